"""Dense 1..N numbering of a DataFrame in a total order, without a single partition.

``row_number()`` over a window with no partition moves every row into one
task, so it is used only on a lookup table fetched within a row bound. Larger
inputs are range-partitioned on the sort key, sorted inside each partition
and checkpointed to the shared folder, which fixes the sampled range bounds
and each row's place in its partition. Per-partition counts (one row per
partition) give running offsets, and a row's key is its partition's offset
plus its place in the partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from churnscope.operators.local import fetch_within, from_rows
from churnscope.session import shared_dir

_PART, _ROW, _OFFSET = "_nb_part", "_nb_row", "_nb_offset"
SMALL_ROWS_CONF = "churnscope.numberInOneTaskMaxRows"
DEFAULT_SMALL_ROWS = 100_000


@dataclass
class Numbered:
    """A numbered DataFrame and its exact row count."""
    df: DataFrame
    rows: int


def _sort_exprs(order: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def number_local(local: DataFrame, order: list[str | Column], key: str, rows: int) -> Numbered:
    """Number a local relation of ``rows`` rows (fetched under a bound) in one window."""
    sort = _sort_exprs(order)
    numbered = local.withColumn(key, F.row_number().over(Window.orderBy(*sort)).cast("long"))
    return Numbered(numbered.select(key, *[c for c in local.columns if c != key]), rows)


def dense_number(df: DataFrame, order: list[str | Column], key: str,
                 partitions: int | None = None, expect_small: bool = False,
                 distinct: bool = False) -> Numbered:
    """Number the rows of ``df`` 1..N by ``order`` (ascending, nulls last).

    The order must be total (no ties) for the keys to be reproducible; number
    distinct rows ordered by all their columns. The key column comes first.
    With ``distinct``, which needs ``order`` to name all columns, equal rows count once.
    Equal rows share a range, so they are dropped there without a shuffle of their own.

    With ``expect_small`` (a lookup table such as the contract dimension), at
    most the bound plus one row is fetched; when the table fits, it is numbered
    as a local relation, which is what a broadcast would ship anyway. Larger
    tables, and every table without ``expect_small``, take the distributed path.
    """
    spark = df.sparkSession
    shared_dir(spark)
    sort = _sort_exprs(order)
    cols = [key] + [c for c in df.columns if c != key]
    if expect_small and partitions is None:
        bound = int(spark.conf.get(SMALL_ROWS_CONF, str(DEFAULT_SMALL_ROWS)))
        fetched = fetch_within(df.distinct() if distinct else df, bound)
        if fetched is not None:
            return number_local(fetched[0], order, key, fetched[1])
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = df.repartitionByRange(n_parts, *sort)
    placed = ((ranges.distinct() if distinct else ranges)
              .sortWithinPartitions(*sort)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_ROW, F.monotonically_increasing_id()))
    placed = placed.checkpoint(eager=True)
    counts = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to collect.
    offsets = counts.select(_PART, F.coalesce(F.sum("n").over(running), F.lit(0)).alias(_OFFSET),
                            "n").collect()
    total = sum(r["n"] for r in offsets)
    offset_df = from_rows(spark, [(r[_PART], r[_OFFSET]) for r in offsets],
                          StructType([StructField(_PART, IntegerType()), StructField(_OFFSET, LongType())]))
    place_in_part = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    numbered = (placed.join(F.broadcast(offset_df), _PART)
                .withColumn(key, (F.col(_OFFSET) + place_in_part + 1).cast("long")))
    return Numbered(numbered.select(*cols), total)
