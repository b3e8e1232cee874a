"""Dense keys, skew-aware joins and the fact's grain."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnscope.operators.joins import skew_join
from churnscope.operators.numbering import dense_number
from churnscope.operators.cleaning import add_features, clean
from churnscope.plans.star import build_star
from tests.conftest import extract_frame, extract_row


def test_dense_number_equals_global_row_number(spark):
    rows = [(f"id{i % 37:03d}", None if i % 11 == 0 else f"v{i % 5}") for i in range(500)]
    df = spark.createDataFrame(rows, "a string, b string").distinct()
    expected = df.withColumn("k", F.row_number().over(
        Window.orderBy(F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last())))
    for parts, small in ((1, False), (3, False), (16, False), (None, False), (None, True)):
        got = dense_number(df.repartition(7), ["a", "b"], "k", partitions=parts, expect_small=small)
        assert got.rows == df.count()
        assert sorted(map(tuple, got.df.select("k", "a", "b").collect()), key=str) == \
            sorted(map(tuple, expected.select("k", "a", "b").collect()), key=str)


def test_skew_join_equals_plain_join(spark):
    left = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [(f"k{i}", i) for i in range(100)] + [(None, -1)],
        "key string, v int")
    right = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "c"), ("k7", "d"),
                                   ("nomatch", "e"), (None, "f")], "key string, w string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(map(str, left.join(right, "key", how).collect()))
        split = skew_join(left, right, "key", how)
        assert sorted(map(str, split.collect())) == plain, how


def test_skew_join_salted_path(spark):
    left = spark.createDataFrame([("hot", i) for i in range(200)] + [("k", 1)], "key string, v int")
    right = spark.createDataFrame([("hot", j) for j in range(5)] + [("k", 9)], "key string, w int")
    spark.conf.set("churnscope.broadcastMaxRows", "2")
    try:
        got = skew_join(left, right, "key", "left")
        assert got.count() == 1001
        assert sorted(map(str, got.collect())) == sorted(map(str, left.join(right, "key", "left").collect()))
    finally:
        spark.conf.unset("churnscope.broadcastMaxRows")


def test_fact_grain_and_null_keys(spark):
    rows = [
        extract_row(customerID="A"), extract_row(customerID="A"),            # identical twice
        extract_row(customerID="B"), extract_row(customerID="B", gender="Male"),  # two variants
        extract_row(customerID="C", PaperlessBilling=None),
        extract_row(customerID="D", Contract=None),
        extract_row(customerID="E", tenure=None),
    ]
    s = build_star(add_features(clean(extract_frame(spark, rows)).silver))
    fact = s.fact.collect()
    by_id = {}
    for r in fact:
        by_id.setdefault(r.customer_id, []).append(r)
    assert len(by_id["A"]) == 2 and len(by_id["B"]) == 4
    assert by_id["C"][0].payment_key is None and by_id["C"][0].contract_key is not None
    assert by_id["D"][0].contract_key is None
    contract = {(r.contract, r.tenure_bucket): r.contract_key for r in s.dim_contract.collect()}
    assert contract[(None, "New")] == max(contract.values())
    assert by_id["E"][0].tenure_bucket == "Loyal"
    keys = sorted(r.customer_key for r in s.dim_customer.collect())
    assert keys == list(range(1, len(keys) + 1))


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_equal_rows_are_numbered_once(spark, parts):
    rows = [(a, b) for a in ("x", "y", None) for b in (None, "p", "q")]
    df = spark.createDataFrame(rows * 5 + [("y", "p")] * 500, "a string, b string").repartition(7)
    got = dense_number(df, ["a", "b"], "k", partitions=parts, distinct=True)
    expected = sorted(rows, key=lambda r: [(x is None, x or "") for x in r])
    assert got.rows == 9 and [tuple(r) for r in got.df.orderBy("k").collect()] == [
        (k, *row) for k, row in enumerate(expected, 1)]
