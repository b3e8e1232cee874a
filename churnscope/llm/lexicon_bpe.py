"""Byte-pair encoding through a lexicon automaton, and decoding.

The corpus's frequent words are compiled with their token ids into a minimal
acyclic transducer: words share prefixes and suffixes, and the numbers along a
word's path add up to its place in the table of ids. The compiled arrays are
one file that every task maps into memory. Words outside the lexicon are merged
by the tokenizer's own rules, so results do not depend on the lexicon.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from churnscope.llm.pretokens import WORDS, encode_each, load_tokenizer, piece_frequencies


def compile_lexicon(entries: dict[str, list[int]]) -> np.ndarray:
    """The transducer of ``entries`` (word to ids) as one integer array.

    Words are added in byte order; once a branch is complete, states with equal
    ends are merged into one.
    """
    words = sorted((word.encode(), ids) for word, ids in entries.items())
    merged: dict[tuple, int] = {}
    states: list[tuple] = []  # (ends a word, ((byte, next state), ...))
    path: list[list] = [[False, []]]  # open states of the last word: ends a word, arcs

    def close(depth: int) -> None:
        while len(path) > depth:
            final, arcs = path.pop()
            state = (final, tuple(arcs))
            number = merged.setdefault(state, len(states))
            if number == len(states):
                states.append(state)
            path[-1][1][-1] = (path[-1][1][-1][0], number)

    last = b""
    for word, _ in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared + 1)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(1)
    states.append((path[0][0], tuple(path[0][1])))  # the start is the last state

    below = np.zeros(len(states), np.int64)  # words that end at or after a state
    arcs: list[tuple[int, int, int]] = []
    for number, (final, out) in enumerate(states):
        passed = int(final)
        for byte, target in out:
            arcs.append((number * 256 + byte, target, passed))
            passed += int(below[target])
        below[number] = passed
    keys, targets, skips = np.array(arcs, np.int64).reshape(-1, 3).T
    sizes = np.cumsum([0, *(len(ids) for _, ids in words)])
    final = np.array([f for f, _ in states], np.int64)
    ids = np.fromiter((i for _, found in words for i in found), np.int64)
    longest = max((len(w) for w, _ in words), default=0)
    head = np.array([len(keys), len(final), len(sizes), longest])
    return np.concatenate([head, keys, targets, skips, final, sizes, ids])


class Lexicon:
    """Looks up many words at once in a compiled array."""

    def __init__(self, data: np.ndarray):
        arcs, states, sizes, self.longest = data[:4].tolist()
        ends = np.cumsum([4, arcs, arcs, arcs, states, sizes])
        (self.keys, self.targets, self.skips, self.final, self.starts) = (
            data[a:b] for a, b in zip(ends, ends[1:], strict=False))
        self.ids = data[ends[-1]:]

    def find(self, words: list[bytes]) -> list[np.ndarray | None]:
        """Ids of each word, or None where the lexicon lacks it."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        begin = np.cumsum(size) - size
        state = np.where(size <= self.longest, len(self.final) - 1, -1)
        place = np.zeros(len(words), np.int64)
        for j in range(self.longest if len(self.keys) else 0):
            at = np.flatnonzero((size > j) & (state >= 0))
            if not len(at):
                break
            wanted = state[at] * 256 + text[begin[at] + j]
            arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[arc] == wanted
            state[at] = np.where(found, self.targets[arc], -1)
            place[at] += self.skips[arc]
        known = (state >= 0) & (self.final[state] == 1)
        bounds = self.starts
        return [self.ids[bounds[p]:bounds[p + 1]] if k else None
                for p, k in zip(place.tolist(), known.tolist(), strict=True)]


@lru_cache(maxsize=2)
def mapped_lexicon(name: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


@lru_cache(maxsize=2)
def token_names(tokenizer: str) -> list[str]:
    loaded = load_tokenizer(tokenizer)
    return [loaded.id_to_token(i) or "" for i in range(loaded.get_vocab_size())]


def decode(ids: Iterable[int], tokenizer: str) -> str:
    """The text of ids, for a tokenizer without a decoder: its tokens, spaced."""
    return " ".join(map(token_names(tokenizer).__getitem__, ids))


def share_lexicon(docs: DataFrame, tokenizer: str, words: int) -> str:
    """Compile the most frequent words of ``docs`` and hand the file to every executor."""
    top = (piece_frequencies(docs.select("text")).orderBy(F.desc("n"), "piece").limit(words)
           .select("piece").toArrow()["piece"].to_pylist())
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(SparkFiles.getRootDirectory(), name)  # Spark's own folder, removed by it
    np.save(path, compile_lexicon(dict(zip(top, encode_each(tokenizer, top), strict=True))))
    docs.sparkSession.sparkContext.addFile(path)
    return name


def encode_documents(docs: DataFrame, tokenizer: str, words: int = 100_000,
                     digests: bool = False) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs``.

    With ``digests``, ``doc_id, n_tokens, ids_sha256, decoded_sha256`` instead:
    lowercase hex, of the ids as little-endian 32-bit integers and of the text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts have no ids and decode to an empty text; repeated rows stay.
    ``tokenizer`` is a tokenizer file without a decoder that separates white
    space from words. ``words`` bounds the lexicon, not the vocabulary.
    """
    name = share_lexicon(docs, tokenizer, words)
    columns = ("doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests
               else "doc_id long, ids array<int>, decoded string")

    def results(doc_ids: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
        texts = [decode(i.tolist(), tokenizer) for i in ids]
        if digests:
            return pa.record_batch(
                [doc_ids, pa.array(map(len, ids), pa.int64()),
                 pa.array((hashlib.sha256(i.tobytes()).hexdigest() for i in ids), pa.string()),
                 pa.array((hashlib.sha256(t.encode()).hexdigest() for t in texts), pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        return pa.record_batch([doc_ids, pa.array(ids, pa.list_(pa.int32())),
                                pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = mapped_lexicon(name)
        known: dict[str, bytes] = {}
        for batch in batches:
            for begin in range(0, batch.num_rows, 250):
                part = batch.slice(begin, 250)
                texts = [WORDS.findall(t or "") for t in part.column(1).to_pylist()]
                if len(known) > 300_000:
                    known.clear()
                new = list({w for text in texts for w in text if w not in known})
                found = lexicon.find([w.encode() for w in new])
                unseen = [w for w, ids in zip(new, found, strict=True) if ids is None]
                merged = iter(encode_each(tokenizer, unseen))
                for word, ids in zip(new, found, strict=True):
                    known[word] = np.array(next(merged) if ids is None else ids, "<i4").tobytes()
                yield results(part.column(0), [
                    np.frombuffer(b"".join(map(known.__getitem__, t)), "<i4") for t in texts])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, columns))

