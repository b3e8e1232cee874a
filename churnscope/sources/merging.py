"""One raw extract from export files that deliver some rows again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.schemas import EXTRACT_COLUMNS


def rows_per_file(typed: DataFrame) -> DataFrame:
    """Each distinct row of ``typed`` with every file that holds it and how often (``copies``).

    ``more`` is how often the file holds it beyond all files before it in name order.
    """
    held = typed.groupBy(*EXTRACT_COLUMNS, "file_name").agg(F.count(F.lit(1)).alias("copies"))
    before = (Window.partitionBy(*EXTRACT_COLUMNS).orderBy("file_name")
              .rowsBetween(Window.unboundedPreceding, -1))
    known = F.coalesce(F.max("copies").over(before), F.lit(0))
    return held.withColumn("more", F.greatest(F.col("copies") - known, F.lit(0)))


def merge_files(held: DataFrame, chunk: int = 10_000) -> DataFrame:
    """Each distinct row as often as in the file that holds it most often, with its first and last file.

    ``held`` comes from ``rows_per_file``. Copies of a very frequent row are made in
    chunks, which spread over the tasks.
    """
    rows = held.groupBy(*EXTRACT_COLUMNS).agg(
        F.max("copies").alias("copies"), F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"))
    chunks = rows.withColumn("start", F.explode(F.sequence(F.lit(1).cast("long"), "copies", F.lit(chunk).cast("long"))))
    return (chunks.repartition("customerID", "start")
            .withColumn("copy", F.explode(F.sequence("start", F.least("copies", F.col("start") + chunk - 1))))
            .select(*EXTRACT_COLUMNS, "first_file", "last_file"))


def added_rows(held: DataFrame) -> DataFrame:
    """How many rows each file holds and how many it added to the merged extract."""
    return held.groupBy("file_name").agg(F.sum("copies").alias("rows_held"), F.sum("more").alias("rows_added"))
