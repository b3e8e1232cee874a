"""Landing CSV export files as they arrive, from a stream of line files.

The source folder receives one Parquet file per CSV export file, holding
that file's ``(line_id, file_name, line_no, line)`` rows, so every CSV file
is whole inside one micro-batch. A batch takes files up to a number of bytes,
so many small files don't each pay for a batch. It is landed like a batch load and
written to its own ``_batch`` partition with a dynamic overwrite: a batch
replayed after a restart replaces its own output, so every file lands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnscope.schemas import EXTRACT_COLUMNS
from churnscope.sources.csv_lines import land

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
# Schemas of the landed outputs, so an output with no rows yet still reads back.
OUTPUT_SCHEMAS = {
    "landing": ", ".join(f"{c} string" for c in EXTRACT_COLUMNS) + ", file_name string, line_no bigint",
    "csv_line_errors": "file_name string, line_no bigint, line string, field_count int, reason string",
    "csv_file_errors": "file_name string, line_no bigint, line string, reason string, is_data boolean",
}


DEFAULT_BATCH_BYTES = 512 << 20


def _append(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(path))


def land_batch(lines: DataFrame, batch_id: int, out_root: str) -> None:
    landed = land(lines.select("line_id", "file_name", "line_no", "line"))
    _append(landed.rows, f"{out_root}/landing", batch_id)
    _append(landed.line_errors, f"{out_root}/csv_line_errors", batch_id)
    _append(landed.file_errors, f"{out_root}/csv_file_errors", batch_id)


def start_landing(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True,
                  schema: str = LINE_SCHEMA, bytes_per_batch: int = DEFAULT_BATCH_BYTES) -> StreamingQuery:
    """Land the files of ``source``: ``files_per_batch`` at a time, or without it up to ``bytes_per_batch``."""
    limit = (("maxFilesPerTrigger", files_per_batch) if files_per_batch
             else ("maxBytesPerTrigger", bytes_per_batch))
    lines = spark.readStream.schema(schema).option(*limit).parquet(source)
    writer = (lines.writeStream.foreachBatch(lambda df, i: land_batch(df, i, out_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def landed_table(spark: SparkSession, out_root: str, name: str = "landing") -> DataFrame:
    """A landed output with the batch column removed (empty schema if nothing landed yet)."""
    schema = OUTPUT_SCHEMAS[name] + ", _batch bigint"
    return spark.read.schema(schema).parquet(f"{out_root}/{name}").drop("_batch")
