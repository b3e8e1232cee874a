"""Churn drivers and the subscriber history, against reference SQL and hand-worked rows."""
from datetime import datetime, timezone

import pytest

from churnscope import jobs
from churnscope.operators.cleaning import clean
from tests.conftest import extract_frame, extract_row
from tests.test_reports_sql import _rows


def test_charge_bands_cut_near_their_ranks(spark, small_dir):
    charges = sorted(r[0] for r in jobs.gold_rows(spark, small_dir)
                     .where("monthly_charges is not null").select("monthly_charges").collect())
    bands = jobs.charge_band_churn(spark, small_dir).orderBy("band").collect()
    assert sum(b.customers for b in bands) == len(charges)
    for b, following in zip(bands, bands[1:]):
        assert b.charge_max < following.charge_min
        ranks = charges.index(b.charge_max) + 1, len(charges) - charges[::-1].index(b.charge_max)
        wanted, slack = b.band * len(charges) / 10, 0.01 * len(charges) + 1
        assert ranks[0] - slack <= wanted <= ranks[1] + slack


def test_lift_on_unseen_customers(spark, data_root):
    bands = jobs.churn_model_lift(spark, f"{data_root}/sf0.01").orderBy("band").collect()
    sizes = [b.customers for b in bands]
    assert [b.band for b in bands] == list(range(1, 11)) and max(sizes) - min(sizes) <= 1
    assert bands[0].lift >= 2 > bands[-1].lift


def at(day, month=1):
    return datetime(2026, month, day, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def feed(spark):
    """Made-up events: a late one, a redelivery, a delete, a rejected image, two in one instant."""
    rows = [(1, "a", "upsert", at(5), "10", "No"), (1, "a", "upsert", at(5), "10", "No"),
            (3, "a", "upsert", at(9, 2), "20", "Yes"), (2, "a", "upsert", at(7), "n/a", "No"),
            (4, "b", "delete", at(3), None, None), (5, "c", "upsert", at(4, 3), "5", "Yes"),
            (6, "c", "upsert", at(4, 3), "6", "Yes")]
    image = extract_row()
    names = [c for c in image if c not in ("customerID", "TotalCharges", "Churn")]
    frame = spark.createDataFrame(
        rows, "change_id long, customerID string, op string, changed_at timestamp, TotalCharges string, Churn string")
    images = extract_frame(spark, [image]).select(*names)
    return frame.crossJoin(images).selectExpr("*", "changed_at as received_at")


@pytest.fixture(scope="module")
def silver(spark):
    return clean(extract_frame(spark, [
        extract_row(customerID="a", TotalCharges="1"), extract_row(customerID="a", TotalCharges="2"),
        extract_row(customerID="b", Churn="Yes"), extract_row(customerID="B")])).silver


def test_history_agrees_with_state_at_any_instant(spark, odd_dir):
    versions = jobs.subscriber_history(spark, odd_dir)
    for instant in (at(1), at(11, 2), at(30, 6), at(1, 12)):
        text = instant.strftime("timestamp'%Y-%m-%d 00:00:00'")
        valid = versions.where(f"(valid_from is null or valid_from <= {text}) "
                               f"and (valid_to is null or valid_to > {text})")
        state = jobs.subscriber_state_as_of(spark, odd_dir, instant)
        assert _rows(valid.drop("valid_from", "valid_to", "is_current").collect()) == _rows(state.collect())


def rows_made(df, operator):
    """How many rows each ``operator`` of the plan made when ``df`` was last computed."""
    found, nodes = [], [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif "QueryStage" in node.nodeName():
            nodes.append(node.plan())
        elif node.nodeName() == operator:
            found.append(node.metrics().apply("numOutputRows").value())
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return found
