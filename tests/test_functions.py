"""Edge rows for cleaning, features, exact rounding and labels."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnscope.functions.features import churn_flag, tenure_bucket, yes_no
from churnscope.functions.labels import count_label, delta_label, money_label, percent_label
from churnscope.functions.money import half_up_quotient, rate_pct, ratio_of_rates
from churnscope.operators.cleaning import add_features, clean
from tests.conftest import extract_frame, extract_row


@pytest.mark.parametrize("text,expected", [
    ("", "missing"), (" ", "missing"), ("  ", "missing"), (None, "missing"), ("NaN", "missing"),
    ("nan", "missing"), (" 1.5 ", "ok"), ("1448.2500000000001", "ok"), ("n/a", "malformed"),
    ("\t", "malformed"), ("1,982.26", "malformed"), ("abc", "malformed"), ("12", "ok"),
])
def test_total_charges_status(spark, text, expected):
    df = extract_frame(spark, [extract_row(TotalCharges=text)])
    cleaned = clean(df)
    kept, quarantined = cleaned.silver.count(), cleaned.rejected.count()
    assert (kept, quarantined) == {"ok": (1, 0), "missing": (0, 0), "malformed": (0, 1)}[expected]


def test_total_charges_rounding(spark):
    rows = [extract_row(TotalCharges=t) for t in (" 1.5 ", "1448.2500000000001", "1.005", "2.0049")]
    got = [r.total_charges for r in clean(extract_frame(spark, rows)).silver.collect()]
    assert got == [Decimal("1.50"), Decimal("1448.25"), Decimal("1.01"), Decimal("2.00")]


def test_quarantine_keeps_text(spark):
    rows = [extract_row(customerID="0001-AAAAA", TotalCharges="1,982.26")]
    got = clean(extract_frame(spark, rows)).rejected.collect()
    assert [tuple(r) for r in got] == [("0001-AAAAA", "1,982.26")]


@pytest.mark.parametrize("tenure,bucket", [
    (0, "New"), (12, "New"), (13, "Growing"), (24, "Growing"), (25, "Loyal"), (72, "Loyal"),
    (-1, "Loyal"), (None, "Loyal"),
])
def test_tenure_bucket(spark, tenure, bucket):
    df = spark.createDataFrame([(tenure,)], "t int")
    assert df.select(tenure_bucket(F.col("t"))).first()[0] == bucket


@pytest.mark.parametrize("value,expected", [(1, "Yes"), (0, "No"), (2, "No"), (None, "No")])
def test_senior_recode(spark, value, expected):
    df = spark.createDataFrame([(value,)], "s int")
    assert df.select(yes_no(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize("label,flag", [("Yes", 1), ("No", 0), ("yes", 0), ("Yes ", 0), (None, 0)])
def test_churn_flag(spark, label, flag):
    df = spark.createDataFrame([(label,)], "c string")
    assert df.select(churn_flag(F.col("c"))).first()[0] == flag


def test_revenue_lost_with_null_charge(spark):
    rows = [extract_row(customerID="a", Churn="Yes", MonthlyCharges=None),
            extract_row(customerID="b", Churn="No", MonthlyCharges=None),
            extract_row(customerID="c", Churn="Yes", MonthlyCharges=29.85)]
    gold = add_features(clean(extract_frame(spark, rows)).silver)
    got = {r.customer_id: r.revenue_lost for r in gold.collect()}
    assert got == {"a": None, "b": Decimal("0.00"), "c": Decimal("29.85")}


@pytest.mark.parametrize("c,n,digits,expected", [
    (23, 4000, 2, 0.58), (48, 1685, 2, 2.85), (48, 1685, 1, 2.8), (1, 8, 1, 12.5),
    (1, 3, 2, 33.33), (2, 3, 2, 66.67), (0, 5, 1, 0.0), (3, 0, 2, None),
])
def test_rate_rounds_half_up_exactly(spark, c, n, digits, expected):
    df = spark.createDataFrame([(c, n)], "c long, n long")
    assert df.select(rate_pct(F.col("c"), F.col("n"), digits)).first()[0] == expected


def test_rate_matches_integer_rounding_on_many_pairs(spark):
    pairs = [(c, n) for n in range(1, 400, 7) for c in range(0, n + 1, 3)]
    df = spark.createDataFrame(pairs, "c long, n long")
    got = df.select("c", "n", rate_pct(F.col("c"), F.col("n"), 2).alias("r")).collect()
    for r in got:
        assert r.r == ((2 * r.c * 10000 + r.n) // (2 * r.n)) / 100


def test_half_up_quotient_negative_and_ratio(spark):
    df = spark.createDataFrame([(-5, 2, 1, 4)], "a long, b long, c long, d long")
    row = df.select(half_up_quotient(F.col("a"), F.col("b"), 0).alias("q"),
                    ratio_of_rates(F.col("c"), F.col("d"), F.col("c"), F.col("d"), 2).alias("r")).first()
    assert row.q == -3.0 and row.r == 1.0


def test_labels(spark):
    df = spark.createDataFrame([(7032, 26.6, 139130.0, -8.2)], "n long, r double, m double, d double")
    row = df.select(count_label(F.col("n")), percent_label(F.col("r")), money_label(F.col("m")),
                    delta_label(F.col("d")), percent_label(F.lit(3.0))).first()
    assert tuple(row) == ("7,032", "26.6%", "$139,130", "-8.2pp vs overall", "3.0%")
