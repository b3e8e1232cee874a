"""Token-id files in Simple-8b: 64-bit words that hold as many ids as fit.

A word's top 4 bits select how many ids share its other 60 bits. Ids are packed
in blocks of 256, whose first words are listed beside them, so a reader decodes
any range of blocks at once with array operations.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from churnscope.llm.pretokens import (LETTERS, LETTERS_APART, SPACED_WORDS, encode_each, encode_words,
                                      load_tokenizer, load_word_encoder)

# Ids per word, by selector. The last one is the escape: an id of over 30 bits takes a word alone.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
BLOCK = 256
FILE_SCHEMA = ("part int, start_in_part long, doc_ids array<long>, n_tokens array<long>, "
               "words binary, block_words binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit words holding ``ids`` (below 2**60), and the first word of each block."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ids = np.append(ids.astype(np.uint64), np.zeros(COUNTS[0], np.uint64))
    width = np.zeros((blocks, BLOCK + COUNTS[0]), np.int8)  # what follows a block fits anywhere
    width[:, :BLOCK].flat[:len(ids) - COUNTS[0]] = np.frexp(
        ids[:-COUNTS[0]].astype(np.float64))[1]
    # The selector of a word that would start at each place: the most ids that fit.
    widest = width[:, :BLOCK].copy()
    selector = np.full(widest.shape, len(COUNTS) - 1, np.int8)
    ahead = 1
    for s in range(len(COUNTS) - 2, -1, -1):
        while ahead < COUNTS[s]:
            np.maximum(widest, width[:, ahead:ahead + BLOCK], out=widest)
            ahead += 1
        fits = widest <= WIDTHS[s]
        if not fits.any():
            break
        selector[fits] = s
    # Follow the words of all blocks side by side.
    step = COUNTS[selector].ravel()
    at = np.arange(0, blocks * BLOCK, BLOCK)
    last = np.minimum(at + BLOCK, len(ids) - COUNTS[0])
    starts = []
    while (open_ := at < last).any():
        starts.append(np.where(open_, at, -1))
        at = np.where(open_, at + step[np.minimum(at, len(step) - 1)], at)
    grid = np.array(starts).T
    block_words = np.concatenate([[0], np.cumsum((grid >= 0).sum(axis=1))[:-1]])
    first = grid[grid >= 0]
    chosen = selector.ravel()[first]
    held = np.minimum(COUNTS[chosen], np.minimum((first // BLOCK + 1) * BLOCK, last[-1]) - first)
    words = chosen.astype(np.uint64) << np.uint64(60)
    order = np.argsort(-held, kind="stable")  # the words that hold a j-th id come first
    longest, slots = held[order], WIDTHS[chosen[order]].astype(np.uint64)
    first, packed = first[order], np.zeros(len(words), np.uint64)
    for j in range(int(longest[0])):
        k = np.searchsorted(-longest, -j, side="left")
        packed[:k] |= ids[first[:k] + j] << (slots[:k] * np.uint64(j))
    words[order] |= packed
    return words, block_words


def unpack(words: np.ndarray, block_words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` put into ``words``, as unsigned 32-bit integers."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    held = COUNTS[chosen]
    if n:  # the last word of a block may be part empty
        sizes = np.full(len(block_words), BLOCK)
        sizes[-1] = n - BLOCK * (len(block_words) - 1)
        held[np.append(block_words[1:], len(words)) - 1] -= np.add.reduceat(held, block_words) - sizes
    word = np.repeat(np.arange(len(words)), held)
    j = np.arange(n) - np.repeat(np.cumsum(held) - held, held)
    width = WIDTHS[chosen].astype(np.uint64)[word]
    mask = (np.uint64(1) << width) - np.uint64(1)
    return ((words[word] >> (width * j.astype(np.uint64))) & mask).astype(np.uint32)


class PieceIds:
    """Ids of texts as little-endian 32-bit integers; remembers up to ``limit`` pieces."""

    def __init__(self, tokenizer: str, limit: int = 1_000_000):
        self.tokenizer, self.limit = tokenizer, limit
        self.ids: dict[str, bytes] = {}
        self.merges_only = load_word_encoder(tokenizer) is not None
        self.pieces = LETTERS_APART if self.merges_only else SPACED_WORDS
        self.special = [t.content for t in
                        load_tokenizer(tokenizer).get_added_tokens_decoder().values()]

    def of_each(self, texts: list[str]) -> list[bytes]:
        # Special tokens cut a text in other places, so it is encoded whole.
        special = [any(s in text for s in self.special) for text in texts]
        pieces = [[] if whole else self.pieces.findall(text) for text, whole in zip(texts, special, strict=True)]
        if len(self.ids) > self.limit:
            self.ids.clear()
        self.learn(list(set(chain.from_iterable(pieces)).difference(self.ids)))
        return [np.array(encode_each(self.tokenizer, [text])[0], "<u4").tobytes() if whole
                else b"".join(map(self.ids.__getitem__, cut))
                for text, cut, whole in zip(texts, pieces, special, strict=True)]

    def learn(self, pieces: list[str]) -> None:
        """Encode and remember pieces not known yet."""
        words = list(filter(LETTERS.fullmatch, pieces)) if self.merges_only else []
        for i in range(0, len(words), 200):  # the library is slower on longer lists
            some = words[i:i + 200]
            self.ids.update(zip(some, encode_words(self.tokenizer, some), strict=True))
        if len(words) < len(pieces):
            others = [x for x in pieces if x not in self.ids]
            for piece, found in zip(others, encode_each(self.tokenizer, others), strict=True):
                self.ids[piece] = np.array(found, "<u4").tobytes()


@lru_cache(maxsize=1)
def piece_ids(tokenizer: str) -> PieceIds:
    """What this process has encoded so far, kept from task to task."""
    return PieceIds(tokenizer)


def encoded(batches: Iterable[pa.RecordBatch], known: PieceIds,
            chars: int = 500_000) -> Iterator[tuple[int | None, bytes]]:
    """Each document's id and token ids; texts of about ``chars`` characters are encoded together."""
    for batch in batches:
        doc_ids: list = []
        texts: list[str] = []
        size = 0
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            doc_ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= chars:
                yield from zip(doc_ids, known.of_each(texts), strict=True)
                doc_ids, texts, size = [], [], 0
        yield from zip(doc_ids, known.of_each(texts), strict=True)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      ids_per_row: int = 250_000) -> None:
    """Encode every text and write the packed ids to ``path`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``. Part files hold disjoint ranges of
    ids in order, nulls first; equal ids are ordered by text. Each text is
    followed by ``end_id``, so null and empty texts have one token. A row holds
    whole documents, about ``ids_per_row`` ids of them.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, start = piece_ids(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list = []
        ids: list[bytes] = []

        def packed() -> pa.RecordBatch:
            sizes = [len(x) // 4 for x in ids]
            words, block_words = pack(np.frombuffer(b"".join(ids), "<u4"))
            return pa.record_batch(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
                 pa.array([words.astype("<u8").tobytes()], pa.binary()),
                 pa.array([block_words.astype("<i8").tobytes()], pa.binary())],
                names=["part", "start_in_part", "doc_ids", "n_tokens", "words", "block_words"])

        size = 0
        for doc_id, found in encoded(batches, known):
            doc_ids.append(doc_id)
            ids.append(found + end)
            size += len(ids[-1]) // 4
            if size >= ids_per_row:
                yield packed()
                start, size, doc_ids, ids = start + size, 0, [], []
        if ids:
            yield packed()

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``, decoded from the files at ``path``.

    ``start`` counts the ids of all documents before this one; ``ids_crc32`` is
    the checksum of the document's ids as little-endian 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per part file: small enough for one task and for a broadcast.
    sizes = files.groupBy("part").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start_in_part", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, sizes, words, block_words = (c[row].as_py() for c in batch.columns)
                ids = unpack(np.frombuffer(words, "<u8"), np.frombuffer(block_words, "<i8"), sum(sizes))
                data, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(sizes)
                yield pa.record_batch(
                    [[part] * len(sizes), doc_ids, start + ends - sizes, sizes,
                     [zlib.crc32(data[4 * (end - size):4 * end])
                      for end, size in zip(ends.tolist(), sizes, strict=True)]], schema=schema)

    return (files.mapInArrow(decode, "part int, doc_id long, start_in_part long, n_tokens long, "
                                     "ids_crc32 long")
            .join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"),
                    "n_tokens", "ids_crc32"))
