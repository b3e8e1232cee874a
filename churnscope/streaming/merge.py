"""Merging the subscriber change feed into the silver table.

The merged table is Parquet, hash-partitioned on ``customer_id`` into
buckets. Each row records the event that wrote it (``_changed_at``,
``_change_id``; null for rows loaded from silver), and a deleted or rejected
customer leaves a tombstone row, so an older event that arrives late, or an
event delivered twice, never overrides a newer one. Replaying a batch
therefore changes nothing.

Per micro-batch:

1. reduce the batch to each customer's latest event (``max_by``, combined
   map-side, so a hot customer costs one row per task);
2. leave out the events no newer than one that the table holds for that customer;
3. rebuild only the buckets those customers live in: their old rows are
   removed (hot ids split off by ``skew_join``) and the cleaned new image, or
   a tombstone, is added;
4. store the new bucket contents and replace those buckets with a dynamic
   partition overwrite, then refresh the per-bucket KPI partials.

What a batch stores on its way is Parquet too, a fraction of a checkpoint's size.

With a table format that supports ``MERGE INTO`` the same plan is one
statement; this version needs only Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnscope.functions.money import rate_pct, total_charge_status
from churnscope.operators.changes import EVENT_ORDER, latest_events
from churnscope.operators.cleaning import silver_projection
from churnscope.operators.joins import join_small, skew_join
from churnscope.schemas import EXTRACT_COLUMNS, SILVER_COLUMNS
from churnscope.session import run_dir
from churnscope.sources.tables import replace_and_read

BUCKET, AT, ID, DELETED = "_bucket", "_changed_at", "_change_id", "_deleted"
DEFAULT_BUCKETS = 64


def bucket_of(customer_id, buckets: int):
    return F.pmod(F.xxhash64(customer_id), F.lit(buckets)).cast("int")


def _with_meta(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.select(*SILVER_COLUMNS, F.lit(None).cast("timestamp").alias(AT),
                       F.lit(None).cast("long").alias(ID), F.lit(False).alias(DELETED),
                       bucket_of(F.col("customer_id"), buckets).alias(BUCKET))


def initialize(silver: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Start the merged table from silver rows (replacing any previous table)."""
    _with_meta(silver, buckets).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
    bucket_kpis(silver.sparkSession.read.parquet(path)).write.mode("overwrite").partitionBy(
        BUCKET).parquet(kpi_path(path))


def kpi_path(path: str) -> str:
    return path.rstrip("/") + "_kpis"


def current(spark: SparkSession, path: str) -> DataFrame:
    """The merged subscriber table: silver columns, tombstones removed."""
    return spark.read.parquet(path).where(~F.col(DELETED)).select(*SILVER_COLUMNS)


def bucket_kpis(table: DataFrame) -> DataFrame:
    """Per bucket: live rows, churned rows and lost monthly revenue."""
    live = ~F.col(DELETED)  # a bucket whose customers are all deleted keeps a row, with zeros
    churned = live & F.coalesce(F.col("churn") == "Yes", F.lit(False))
    return table.groupBy(BUCKET).agg(
        F.count_if(live).alias("customers"), F.count_if(churned).alias("churned"),
        F.sum(F.when(churned, F.col("monthly_charges"))).alias("revenue_lost"))


def refresh_kpis(spark: SparkSession, path: str, buckets: list[int]) -> None:
    """Replace the stored figures of these buckets by those of the merged table."""
    (bucket_kpis(spark.read.parquet(path).where(F.col(BUCKET).isin(buckets)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(kpi_path(path)))


def _new_images(winners: DataFrame, buckets: int) -> DataFrame:
    """Cleaned image of each winning event, or a tombstone for deletes and rejected images."""
    ok = (F.col("op") == "upsert") & (total_charge_status(F.col("TotalCharges")) == "ok")
    tagged = winners.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    cleaned = [F.when(F.col("_ok"), c).alias(name) if name != "customer_id" else c.alias(name)
               for c, name in zip(silver_projection(), SILVER_COLUMNS)]
    return tagged.select(*cleaned, F.col("changed_at").alias(AT), F.col("change_id").alias(ID),
                         (~F.col("_ok")).alias(DELETED),
                         bucket_of(F.col("customerID"), buckets).alias(BUCKET))


def merge_batch(batch: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> int:
    """Apply one batch of change events to the merged table; return the customers changed."""
    spark = batch.sparkSession
    folder = run_dir(spark, "merge")
    latest = latest_events(batch.select("change_id", "customerID", "op", "changed_at", *EXTRACT_COLUMNS[1:]))
    latest = replace_and_read(latest.withColumn(BUCKET, bucket_of(F.col("customerID"), buckets)),
                              f"{folder}/latest")
    n_latest = latest.count()
    if n_latest == 0:
        return 0
    table = spark.read.parquet(path)
    # Only events that the table already holds can be newer, never rows from silver.
    held = table.where(F.col(AT).isNotNull()).select(F.col("customer_id").alias("customerID"), AT, ID)
    stale = replace_and_read(
        held.join(latest.select("customerID", *EVENT_ORDER), "customerID")
        .where(F.struct(AT, ID) >= F.struct(*EVENT_ORDER)).select("customerID").distinct(), f"{folder}/stale")
    n_stale = stale.count()
    winners = join_small(latest, stale, "customerID", "left_anti", n_stale)
    n_winners = n_latest - n_stale
    seen = [r[0] for r in latest.select(BUCKET).distinct().collect()]  # at most `buckets`
    if n_winners == 0:
        # A replay after a stop between the two writes: the table is new, its figures may not be.
        refresh_kpis(spark, path, seen)
        return 0
    touched = [r[0] for r in winners.select(BUCKET).distinct().collect()]
    kept = skew_join(table.where(F.col(BUCKET).isin(touched)),
                     winners.select(F.col("customerID").alias("customer_id")),
                     "customer_id", "left_anti")
    rebuilt = replace_and_read(kept.unionByName(_new_images(winners, buckets)), f"{folder}/rebuilt")
    (rebuilt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
    refresh_kpis(spark, path, seen)
    return n_winners


def start_merge(changes: DataFrame, path: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS,
                available_now: bool = True) -> StreamingQuery:
    """Merge a stream of change events into the table at ``path`` (already initialized)."""
    writer = (changes.writeStream
              .foreachBatch(lambda batch, batch_id: merge_batch(batch, path, buckets))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def live_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Headline figures over the merged table, summed from its per-bucket partials."""
    parts = spark.read.parquet(kpi_path(path))
    agg = parts.agg(F.sum("customers").cast("long").alias("customers"),
                    F.sum("churned").cast("long").alias("churned"),
                    F.sum("revenue_lost").alias("revenue_lost"))
    return agg.select(F.coalesce("customers", F.lit(0)).alias("customers"),
                      F.coalesce("churned", F.lit(0)).alias("churned"),
                      rate_pct(F.col("churned"), F.col("customers"), 2).alias("churn_rate_pct"),
                      F.col("revenue_lost").cast("decimal(12,2)").alias("revenue_lost"))




# Reference SQL (DuckDB dialect): the merged table after the whole feed, over the
# raw ``subscriber_extract`` and ``subscriber_changes`` tables.
_LATEST_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS k
    FROM (SELECT DISTINCT * FROM subscriber_changes)) WHERE k = 1),
merged_source AS (
  SELECT * FROM subscriber_extract
  WHERE customerID NOT IN (SELECT customerID FROM latest)
  UNION ALL BY NAME
  SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService,
         MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection,
         TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod,
         MonthlyCharges, TotalCharges, Churn
  FROM latest WHERE op = 'upsert')"""


def _merged_sql() -> str:
    from churnscope.plans.report_sql import silver_cte
    return "WITH " + _LATEST_CTE + "," + silver_cte("merged_source")


SUBSCRIBER_UPSERT_SQL = _merged_sql() + " SELECT * FROM silver"

LIVE_CHURN_KPIS_SQL = _merged_sql() + """, s AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE churn = 'Yes') AS c,
         sum(monthly_charges) FILTER (WHERE churn = 'Yes') AS L FROM silver)
SELECT CAST(n AS BIGINT) AS customers, CAST(c AS BIGINT) AS churned,
       CASE WHEN n = 0 THEN NULL ELSE CAST((2 * CAST(c AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 END
         AS churn_rate_pct,
       CAST(L AS DECIMAL(12,2)) AS revenue_lost FROM s"""
