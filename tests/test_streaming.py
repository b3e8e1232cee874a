"""Streams give the same final tables whatever the batching, order or restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.operators.cleaning import clean
from churnscope.session import shared_dir
from churnscope.streaming import merge, weekly
from tests.test_reports_sql import _rows, duck


def _split_feed(spark, folder, root, parts=3):
    """Write the feed as ``parts`` files in arrival order, plus a redelivered copy at the end."""
    changes = spark.read.parquet(f"{folder}/subscriber_changes.parquet")
    ranked = changes.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "change_id")))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{root}/feed/{p:03d}")
    changes.orderBy("change_id").limit(50).coalesce(1).write.parquet(f"{root}/feed/{parts + 1:03d}")
    return changes.schema


def test_merge_in_batches_equals_reference(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="merge-test-")
    schema = _split_feed(spark, odd_dir, root)
    table = f"{root}/subscribers"
    merge.initialize(clean(jobs.extract(spark, odd_dir)).silver, table, buckets=8)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .parquet(f"{root}/feed/*"))
    merge.start_merge(stream, table, f"{root}/ckpt", buckets=8).awaitTermination()
    expected = _rows(duck(odd_dir).sql(merge.SUBSCRIBER_UPSERT_SQL).fetchall())
    assert _rows(merge.current(spark, table).collect()) == expected
    kpis = merge.live_kpis(spark, table).first()
    assert kpis.customers == len(expected)


def test_merge_batch_replay_changes_nothing(spark, small_dir):
    root = tempfile.mkdtemp(prefix="merge-replay-")
    table = f"{root}/subscribers"
    merge.initialize(clean(jobs.extract(spark, small_dir)).silver, table, buckets=4)
    batch = spark.read.parquet(f"{small_dir}/subscriber_changes.parquet")
    assert merge.merge_batch(batch, table, buckets=4) > 0
    once = _rows(merge.current(spark, table).collect())
    assert merge.merge_batch(batch, table, buckets=4) == 0
    assert _rows(merge.current(spark, table).collect()) == once


def test_merge_stores_its_steps_as_tables_not_checkpoints(spark, small_dir):
    root = tempfile.mkdtemp(prefix="merge-steps-")
    merge.initialize(clean(jobs.extract(spark, small_dir)).silver, f"{root}/subscribers", buckets=4)
    batch = spark.read.parquet(f"{small_dir}/subscriber_changes.parquet")

    def checkpoints():
        return {name for name in os.listdir(shared_dir(spark).removeprefix("file:")) if name.startswith("rdd-")}

    before = checkpoints()
    assert merge.merge_batch(batch, f"{root}/subscribers", buckets=4) > 0
    assert checkpoints() == before


def test_merge_stores_whole_events_once_and_skips_stale_ones(spark, small_dir):
    root = tempfile.mkdtemp(prefix="merge-stale-")
    merge.initialize(clean(jobs.extract(spark, small_dir)).silver, f"{root}/subscribers", buckets=4)
    batch = spark.read.parquet(f"{small_dir}/subscriber_changes.parquet")
    customers = batch.select("customerID").distinct().count()
    merge.merge_batch(batch.where("customerID > '5'"), f"{root}/subscribers", buckets=4)
    late = customers - batch.where("customerID > '5'").select("customerID").distinct().count()
    folder = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    assert merge.merge_batch(batch, f"{root}/subscribers", buckets=4) == late > 0
    (steps,) = (f"{folder}/{name}" for name in set(os.listdir(folder)) - before if name.startswith("merge-"))
    assert [name for name in os.listdir(steps) if "op" in spark.read.parquet(f"{steps}/{name}").columns] == ["latest"]


def test_weekly_counts_resume_after_restart(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="weekly-test-")
    schema = _split_feed(spark, odd_dir, root, parts=2)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/feed/*")
    weekly.start_weekly(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    first = spark.read.parquet(f"{root}/out").count()
    # A second run on the same checkpoint finds nothing new and keeps the totals.
    weekly.start_weekly(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    expected = _rows(duck(odd_dir).sql(weekly.WEEKLY_CHURN_EVENTS_SQL).fetchall())
    assert _rows(spark.read.parquet(f"{root}/out").collect()) == expected
    assert first == len(expected)
