"""Distinct customers over any span of months, from one stored sketch a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.history import utc_month

SKETCH_BITS = 17  # 2^17 registers: a standard error of 0.3 percent in 128 KB a month


def monthly_sketches(changes: DataFrame) -> DataFrame:
    """``month, sketch`` of the customers with an event in each UTC month.

    Ids are hashed first, as sketches of text ignore the empty one.
    """
    return (changes.groupBy(utc_month(F.col("changed_at")).alias("month"))
            .agg(F.hll_sketch_agg(F.xxhash64("customerID"), SKETCH_BITS).alias("sketch")))


def customers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers from each month to itself and each later one."""
    starts = F.broadcast(sketches.select(F.col("month").alias("from_month")))  # one row a month
    so_far = (Window.partitionBy("from_month").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = (sketches.join(starts, F.col("from_month") <= F.col("month"))
              .select("from_month", "month", F.hll_union_agg("sketch").over(so_far).alias("sketch")))
    # A sketch's own estimate depends on the order of its input; that of a union does not.
    return merged.select("from_month", F.col("month").alias("to_month"), F.hll_sketch_estimate(
        F.hll_union("sketch", "sketch")).alias("approx_customers"))
