"""Small relations fetched to the driver under a row bound and handed back to the JVM.

A lookup table (a small dimension, the few ids with several variants, one
row per partition) is fetched once, at most ``bound + 1`` rows, so its size
is proven before anything is broadcast. It comes back as Arrow record
batches: tasks that read it run entirely in the JVM and start no Python
worker, which a DataFrame built from Python rows would need.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_arrow(spark: SparkSession, table: pa.Table, schema: StructType) -> DataFrame:
    """An Arrow table as a DataFrame with ``schema``."""
    return spark.createDataFrame(table, schema)


def from_rows(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A short list of driver-side tuples (ordered as ``schema``) as a DataFrame."""
    names = schema.fieldNames()
    table = pa.table({name: [r[i] for r in rows] for i, name in enumerate(names)})
    return from_arrow(spark, table, schema)


def fetch_within(df: DataFrame, bound: int) -> tuple[DataFrame, int] | None:
    """``df`` as a local relation and its row count, or None when it has more than ``bound`` rows."""
    table = df.limit(bound + 1).toArrow()
    if table.num_rows > bound:
        return None
    return from_arrow(df.sparkSession, table, df.schema), table.num_rows
