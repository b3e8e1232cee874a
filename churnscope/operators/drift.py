"""How far columns moved between two refreshes, from the stored distributions of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.schemas import GOLD_COLUMNS, gold_schema

NUMBERS = [f.name for f in gold_schema().fields if f.dataType.typeName() != "string"]
COMPARED = [c for c in GOLD_COLUMNS if c != "customer_id"]
NUMBER = "decimal(18,2)"


def distributions(gold: DataFrame) -> DataFrame:
    """``column_name, text, number, n``: how many gold rows hold each value of each column.

    A value is in ``text`` or ``number``, by its column's type; null is a value.
    """
    values = F.array(*(F.struct(
        F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text") if c in NUMBERS else F.col(c).alias("text"),
        (F.col(c) if c in NUMBERS else F.lit(None)).cast(NUMBER).alias("number")) for c in COMPARED))
    return (gold.select(F.explode(values).alias("v")).groupBy("v.column_name", "v.text", "v.number")
            .agg(F.count("*").alias("n")))


def drift(before: DataFrame, after: DataFrame, limit: float = 0.025) -> DataFrame:
    """``column_name, distance, drifted`` for two runs' ``distributions``.

    Text columns: half the sum of the differences between the values' shares. Numbers:
    the largest difference between the shares of rows up to any value, null counting as
    the least. Both lie between 0 and 1. A run without rows has shares of 0.
    """
    both = (before.select("column_name", "text", "number", F.col("n").alias("b"), F.lit(0).alias("a"))
            .union(after.select("column_name", "text", "number", F.lit(0), F.col("n")))
            .groupBy("column_name", "text", "number").agg(F.sum("b").alias("b"), F.sum("a").alias("a")))
    totals = both.groupBy("column_name").agg(F.sum("b").alias("all_b"), F.sum("a").alias("all_a"))

    def gap(b: str, a: str):
        share = [F.coalesce(F.try_divide(F.col(x), F.col(f"all_{x[-1]}")), F.lit(0.0)) for x in (b, a)]
        return F.abs(share[0] - share[1])

    is_number = F.col("column_name").isin(NUMBERS)
    texts = (both.where(~is_number).join(F.broadcast(totals), "column_name")  # one row a column
             .groupBy("column_name").agg((F.sum(gap("b", "a")) / 2).alias("distance")))
    # Running counts in two steps, within ranges of values and over the ranges, so that a
    # column with many values is spread over tasks.
    numbers = both.where(is_number).withColumn("range", F.floor(F.col("number") / 50))
    earlier = Window.partitionBy("column_name").orderBy(F.asc_nulls_first("range")).rowsBetween(
        Window.unboundedPreceding, -1)
    ranges = (numbers.groupBy("column_name", "range").agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
              .select("column_name", "range", *(F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"before_{x}")
                                                for x in "ba")))
    so_far = Window.partitionBy("column_name", "range").orderBy(F.asc_nulls_first("number"))
    summed = (numbers.select("column_name", "range", *(F.sum(x).over(so_far).alias(f"to_{x}") for x in "ba"))
              .join(ranges.withColumnsRenamed({"column_name": "c", "range": "r"}),
                    (F.col("column_name") == F.col("c")) & F.col("range").eqNullSafe(F.col("r")))
              .select("column_name", *((F.col(f"to_{x}") + F.col(f"before_{x}")).alias(f"run_{x}") for x in "ba")))
    steps = (summed.join(F.broadcast(totals), "column_name")
             .groupBy("column_name").agg(F.max(gap("run_b", "run_a")).alias("distance")))
    return texts.union(steps).withColumn("drifted", F.col("distance") > limit)
