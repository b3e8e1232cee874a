"""Token counts of whole documents without materialising token ids.

Pieces are counted once per distinct pre-token over the corpus. A document's
count is the sum, over its pre-tokens, of frequency times pieces. Frequent
pre-tokens, which would make hot join keys, are looked up in a broadcast table
of fixed size; all others are joined by a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnscope.llm.pretokens import WORDS, encode_each, piece_frequencies
from churnscope.session import run_dir


def pretoken_pieces(frequencies: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``pieces``, the number of tokens of each distinct pre-token."""
    schema = pa.schema([("piece", pa.string()), ("n", pa.int64()), ("pieces", pa.int32())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(ids) for ids in encode_each(tokenizer, batch.column(0).to_pylist())]
            yield pa.record_batch([*batch.columns, pa.array(sizes, pa.int32())], schema=schema)

    return frequencies.mapInArrow(encode, "piece string, n long, pieces int")


def count_tokens(docs: DataFrame, tokenizer: str, frequent: int = 200_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts have 0 bytes and 0 tokens; repeated rows and ids stay apart.
    ``tokenizer`` is a tokenizer file that separates white space from words,
    readable on every executor. ``frequent`` bounds the broadcast table.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "pretokens")
    pretoken_pieces(piece_frequencies(docs.select("text")), tokenizer).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    head = pieces.orderBy(F.desc("n"), "piece").limit(frequent).select("piece", "pieces").toArrow()
    known = spark.sparkContext.broadcast(
        dict(zip(head["piece"].to_pylist(), head["pieces"].to_pylist(), strict=True)))
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                        ("n_known", pa.int64()), ("piece", pa.string()), ("n", pa.int64())])

    def rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The tokens of a document's frequent pre-tokens, and a row for each other one."""
        sizes = known.value
        for batch in batches:
            out: list[tuple] = []
            for row, doc_id, value in zip(*(batch.column(i) for i in range(3)), strict=True):
                text = value.as_py() or ""
                tokens, others = 0, []
                for piece, n in Counter(WORDS.findall(text)).items():
                    size = sizes.get(piece)
                    if size is None:
                        others.append((piece, n))
                    else:
                        tokens += n * size
                first, *rest = others or [(None, 0)]
                row = row.as_py()
                out.append((row, doc_id.as_py(), len(text.encode()), tokens, *first))
                out.extend((row, None, None, 0, *other) for other in rest)
                if len(out) >= 50_000:
                    yield pa.record_batch(list(map(list, zip(*out, strict=True))), schema=schema)
                    out = []
            if out:
                yield pa.record_batch(list(map(list, zip(*out, strict=True))), schema=schema)

    frequencies = (docs.select(F.monotonically_increasing_id().alias("row"),
                               F.col("doc_id").cast("long"), "text")
                   .mapInArrow(rare, "row long, doc_id long, n_bytes long, n_known long, "
                                     "piece string, n long"))
    return (frequencies.join(pieces.select("piece", "pieces"), "piece", "left")
            .groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                 F.sum(F.col("n_known") + F.col("n") * F.coalesce("pieces", F.lit(0)))
                 .alias("n_tokens"))
            .drop("row"))
