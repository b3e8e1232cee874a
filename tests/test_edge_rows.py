"""Rows at the edges of what the jobs promise, with results worked out by hand."""

from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.functions.labels import delta_label, percent_label
from churnscope.functions.money import total_charge_status
from churnscope.plans import refresh, reports
from churnscope.plans.star import build_star
from churnscope.operators.cleaning import add_features, clean
from churnscope.streaming import merge
from tests.conftest import extract_frame, extract_row


def test_a_number_with_a_line_break_is_malformed(spark):
    rows = spark.createDataFrame([("12.5",), ("12.5\n",), ("12.5\r",)], "t string")
    assert [r[0] for r in rows.select(total_charge_status(F.col("t"))).collect()] == ["ok", "malformed", "malformed"]


def test_null_values_give_null_labels(spark):
    value = F.lit(None).cast("double")
    assert tuple(spark.range(1).select(percent_label(value), delta_label(value)).first()) == (None, None)
    assert tuple(spark.range(1).select(percent_label(F.lit(26.58)), delta_label(F.lit(16.1))).first()) == (
        "26.6%", "16.1pp vs overall")


def test_lifecycle_positions_do_not_shift(spark):
    rows = [extract_row(customerID="a", tenure=20), extract_row(customerID="b", tenure=40, Churn="Yes")]
    star = build_star(add_features(clean(extract_frame(spark, rows)).silver))
    assert [(r.tenure_bucket, r.position) for r in reports.series_tenure(star).collect()] == [("Growing", 2), ("Loyal", 3)]
    assert [r.position for r in reports.lifecycle_order(star).collect()] == [2, 3]


def change(change_id, customer, op, second):
    image = extract_row(customerID=customer) if op == "upsert" else {c: None for c in extract_row()} | {"customerID": customer}
    at = f"2026-01-01 00:00:{second:02d}"
    return image | {"change_id": change_id, "op": op, "changed_at": at, "received_at": at}


def change_batch(spark, events):
    schema = extract_frame(spark, [extract_row()]).schema
    names = schema.names
    frame = extract_frame(spark, events)
    keys = spark.createDataFrame([(e["customerID"], e["change_id"], e["op"], e["changed_at"], e["received_at"]) for e in events],
                                 "customerID string, change_id long, op string, changed_at string, received_at string")
    return (frame.join(keys, "customerID").withColumn("changed_at", F.col("changed_at").cast("timestamp"))
            .withColumn("received_at", F.col("received_at").cast("timestamp"))
            .select("change_id", "op", "changed_at", "received_at", *names))


def test_kpis_follow_deletes_and_a_stop_between_the_two_writes(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/subscribers"
    merge.initialize(clean(extract_frame(spark, [extract_row(customerID="a")])).silver, path, buckets=1)
    assert merge.live_kpis(spark, path).first()[0] == 1
    merge.merge_batch(change_batch(spark, [change(1, "a", "delete", 1)]), path, buckets=1)
    assert merge.current(spark, path).count() == 0
    assert merge.live_kpis(spark, path).first()[0] == 0
    batch = change_batch(spark, [change(2, "b", "upsert", 2)])
    with monkeypatch.context() as patch:
        patch.setattr(merge, "refresh_kpis", lambda *_: None)  # the stop
        merge.merge_batch(batch, path, buckets=1)
    merge.merge_batch(batch, path, buckets=1)
    assert merge.current(spark, path).count() == merge.live_kpis(spark, path).first()[0] == 1


def test_a_stored_star_gives_the_same_reports(spark, small_dir, tmp_path):
    names = ["churn_overall", "churn_by_contract", "churn_by_payment", "kpi_summary"]
    fresh = [getattr(jobs, n)(spark, small_dir).collect() for n in names]
    refresh.refresh(jobs.extract(spark, small_dir), str(tmp_path))
    spark.conf.set("churnscope.starRoot", str(tmp_path))
    try:
        assert [getattr(jobs, n)(spark, small_dir).collect() for n in names] == fresh
    finally:
        spark.conf.unset("churnscope.starRoot")
