"""Change events and churn events per calendar week, as a streaming aggregation.

Redelivered events are dropped by a streaming deduplication on change_id and
late events count in full: there is no watermark, so the deduplication keeps
every change id in its state store (use the RocksDB provider at scale) and the
weekly counts are re-emitted whole (complete mode) after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnscope.operators.changes import week_start


def weekly_counts(events: DataFrame) -> DataFrame:
    """Per ISO week of changed_at: distinct events, churned upserts and deletes."""
    distinct = events.dropDuplicates(["change_id"])
    churned = (F.col("op") == "upsert") & (F.col("Churn") == "Yes")
    return distinct.groupBy(week_start(F.col("changed_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(churned, F.lit(False))).alias("churn_events"),
        F.count_if(F.col("op") == "delete").alias("deletes"))


def start_weekly(events: DataFrame, out_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Run ``weekly_counts`` and replace ``out_path`` with the full result after each batch."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (weekly_counts(events).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Reference SQL (DuckDB dialect) over the raw ``subscriber_changes`` table.
WEEKLY_CHURN_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT change_id, op, changed_at, Churn FROM subscriber_changes)
SELECT date_trunc('week', timezone('UTC', changed_at)) AS week_start,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE op = 'upsert' AND Churn = 'Yes') AS BIGINT) AS churn_events,
       CAST(count(*) FILTER (WHERE op = 'delete') AS BIGINT) AS deletes
FROM e GROUP BY 1"""
