"""Reading and replacing layer tables.

Every layer write replaces the whole table (``mode("overwrite")``), so a
rerun never adds rows. Tables are Parquet folders by default; any format
Spark can write is accepted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.schemas import EXTRACT_COLUMNS


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """A CSV export with a header: inferred types, or every column as text.

    Values are kept as written: no whitespace trimming. With ``infer=False``
    the header must name the 21 extract columns.
    """
    reader = (spark.read.option("header", True)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    df = reader.option("inferSchema", infer).csv(path)
    if not infer:
        missing = [c for c in EXTRACT_COLUMNS if c not in df.columns]
        if missing:
            raise ValueError(f"CSV header lacks extract columns: {missing}")
        df = df.select(*EXTRACT_COLUMNS)
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished Parquet table lies at ``path``."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException:
        return False


def file_version(spark: SparkSession, path: str) -> str:
    """A name for the present state of the files at ``path``: it changes when one of them does.

    Only the files' names, sizes and times are read, not their content.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select(F.xxhash64("path", "modificationTime", "length").alias("file")))
    count, total = files.agg(F.count("file"), F.coalesce(F.bit_xor("file"), F.lit(0))).first()
    return f"{count}-{total & (1 << 64) - 1:016x}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_and_read(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` over ``path`` and return the stored table."""
    write_table(df, path, fmt)
    return df.sparkSession.read.format(fmt).load(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` without storing rows (replaced each run)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
