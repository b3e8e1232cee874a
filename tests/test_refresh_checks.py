"""Type checks, label repair, drift, audiences and lasting keys on hand-worked rows or against plain versions."""

from decimal import Decimal
from itertools import combinations

import pytest

from churnscope import jobs
from churnscope.operators import audiences, drift, labels_check
from churnscope.operators.cleaning import add_features, clean
from churnscope.plans import lasting_keys
from churnscope.plans.lasting_keys import customers_with_facts, extend_dimension, refresh_keeping_keys
from churnscope.plans.star import CUSTOMER_COLUMNS, build_star, stage
from tests.conftest import extract_frame, extract_row


def gold_of(spark, rows):
    return add_features(clean(extract_frame(spark, rows)).silver)


def test_labels_are_repaired_when_one_is_clearly_nearest(spark):
    values = ["One year", " ONE YEAR ", "Ome yeer", "Two yearss", "Oneyear", "Month‑to‑month", "Three year", "", None]
    table = spark.createDataFrame([(v,) for v in values + ["Oneyear"]], "contract string")
    found = {r.value: (r.row_count, r.suggestion, r.distance)
             for r in labels_check.repair_labels(table, "t", {"contract": labels_check.CONTRACTS}).collect()}
    assert found == {" ONE YEAR ": (1, "One year", 0), "Ome yeer": (1, "One year", 2),
                     "Two yearss": (1, "Two year", 2), "Oneyear": (2, "One year", 1),
                     "Month‑to‑month": (1, "Month-to-month", 2), "Three year": (1, None, None),
                     "": (1, None, None)}
    tie = spark.createDataFrame([("ab",)], "c string")
    assert labels_check.repair_labels(tie, "t", {"c": ["abcdefgh", "xabxxxxx", "ac", "bb"]}).first().suggestion is None


def distance(before, after, column):
    """A column's distance worked out over all its values."""
    one, two = ([r[column] for r in rows] for rows in (before, after))

    def share(rows, fits):
        return sum(map(fits, rows)) / len(rows)

    if column not in drift.NUMBERS:
        return sum(abs(share(one, lambda x: x == v) - share(two, lambda x: x == v)) for v in {*one, *two}) / 2
    low = Decimal(-10 ** 9)
    one, two = ([low if x is None else x for x in rows] for rows in (one, two))
    return max(abs(share(one, lambda x: x <= v) - share(two, lambda x: x <= v)) for v in {*one, *two})


def test_drift_equals_comparing_all_values(spark):
    first = [extract_row(tenure=t, MonthlyCharges=m, TotalCharges=str(20 * t), gender=g, Churn=c) for t, m, g, c in
             [(1, 20.0, "Male", "Yes"), (5, None, None, "No"), (70, 118.75, "Female", "No"), (5, 49.95, "male", None)]]
    second = first[1:] * 2 + [extract_row(tenure=None, TotalCharges="9999.99"), extract_row(tenure=-1)]
    gold = [gold_of(spark, rows) for rows in (first, second)]
    rows, stored = [g.collect() for g in gold], [drift.distributions(g) for g in gold]
    found = {r.column_name: r for r in drift.drift(*stored, limit=0.2).collect()}
    assert set(found) == set(drift.COMPARED) and len(found) == 23
    for column, r in found.items():
        assert r.distance == pytest.approx(distance(*rows, column)), column
        assert r.drifted == (r.distance > 0.2)
    swapped = {r.column_name: r.distance for r in drift.drift(*reversed(stored)).collect()}
    assert swapped == {c: r.distance for c, r in found.items()}
    assert {r.distance for r in drift.drift(stored[1], stored[1]).collect()} == {0.0}


def test_audiences_equal_sets_of_customers(spark, odd_dir):
    gold = jobs.gold_rows(spark, odd_dir)
    attributes = ["gender", "contract", "payment_method", "tenure_bucket"]
    index = audiences.audience_index(gold, attributes).cache()
    met = {}
    for row in gold.select("customer_id", *attributes).distinct().collect():
        for a in attributes:
            if row[a] is not None:
                met.setdefault((a, row[a]), set()).add(row.customer_id)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in audiences.audience_overlap(index).collect()}
    assert found == {(*x, *y): (len(met[x] & met[y]), len(met[x] | met[y])) for x, y in combinations(sorted(met), 2)}
    new, loyal, year = ("tenure_bucket", "New"), ("tenure_bucket", "Loyal"), ("contract", "One year")
    assert audiences.audience_size(index, [[new, loyal], [year]]) == len((met[new] | met[loyal]) & met[year])
    assert audiences.audience_size(index, [[("gender", "unknown")]]) == 0


def test_audience_index_of_odd_rows_sorts_rows_not_single_values(spark):
    rows = [("a", "x", None), ("a", "x", None), ("a", "y", "1"), ("b", None, None), ("c", "x", "1"), (None, "z", "2")]
    gold = spark.createDataFrame(rows, "customer_id string, colour string, size string")
    index = audiences.audience_index(gold, ["colour", "size"])
    plan = index._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("bitmap_construct_agg")  # values are set apart after the bitmaps
    sizes = {(r.attribute, r.value): r.n for r in index.selectExpr("*", "bitmap_count(customers) n").collect()}
    assert sizes == {("colour", "x"): 2, ("colour", "y"): 1, ("size", "1"): 2}
    nobody = audiences.audience_index(gold.where("false"), ["colour", "size"])
    assert nobody.columns == index.columns and nobody.count() == 0


def test_keys_last_over_refreshes(spark, tmp_path):
    def star_rows(tables):
        return {tuple(r)[1:6]: (r.customer_key, r.is_current, r.fact_rows)
                for r in customers_with_facts(tables).collect()}

    def refreshed(previous, rows, name):
        stg = stage(gold_of(spark, rows))
        tables = refresh_keeping_keys(previous, stg, str(tmp_path / name))
        star = build_star(stg)
        star._stored = {n: t.drop("is_current") for n, t in tables.items()}
        return star, tables

    b = [extract_row(customerID="b", gender=None), extract_row(customerID="b", gender="Male")]
    d = extract_row(customerID="d", Contract="Two year")
    first = build_star(stage(gold_of(spark, [*b, d])))
    b_null, b_male, key_d = ("b", None, "No", "Yes", "No"), ("b", "Male", "No", "Yes", "No"), ("d", "Female", "No", "Yes", "No")
    new_a, new_c = ("a", *key_d[1:]), ("c", *key_d[1:])
    later = [b[0], b[0], extract_row(customerID="c", Contract="A new one"), extract_row(customerID="a")]
    second, tables = refreshed(first, later, "second")
    expected = {b_male: (1, False, 0), b_null: (2, True, 2), key_d: (3, False, 0),
                new_a: (4, True, 1), new_c: (5, True, 1)}
    assert star_rows(tables) == expected
    contracts = {r.contract: (r.contract_key, r.is_current) for r in tables["dim_contract"].collect()}
    assert contracts == {"Month-to-month": (1, True), "Two year": (2, False), "A new one": (3, True)}
    again, tables = refreshed(second, later, "again")  # nothing changed
    assert star_rows(tables) == expected
    _, tables = refreshed(again, [*b, d], "back")  # combinations come back with their old keys
    assert star_rows(tables) == {b_male: (1, True, 2), b_null: (2, True, 2), key_d: (3, True, 1),
                                 new_a: (4, False, 0), new_c: (5, False, 0)}


def test_old_and_present_keys_are_brought_together_once(spark, small_dir):
    star = jobs.star(spark, small_dir)
    extended = extend_dimension(star.dim_customer, star.stg, CUSTOMER_COLUMNS, "customer_key")
    assert extended.inputFiles() and all("/known_keys-" in path for path in extended.inputFiles())
    assert sorted(map(tuple, extended.drop("is_current").collect())) == sorted(map(tuple, star.dim_customer.collect()))


def test_small_dimensions_are_extended_from_few_rows(spark, tmp_path, monkeypatch):
    given = {}

    def extend(previous, stg, columns, key):
        given[key] = stg.count()
        return extend_dimension(previous, stg, columns, key)

    monkeypatch.setattr(lasting_keys, "extend_dimension", extend)
    rows = [extract_row(customerID=c, Contract=k) for c in "abc" for k in ("One year", None)]
    stg = stage(gold_of(spark, rows))
    tables = refresh_keeping_keys(build_star(stg), stg, str(tmp_path / "star"))
    assert given == {"customer_key": 6, "contract_key": 2, "payment_key": 2}
    assert {(r.contract, r.contract_key) for r in tables["dim_contract"].collect()} == {("One year", 1), (None, 2)}


def test_first_keys_start_at_one_and_no_rows_give_none(spark):
    stg = stage(gold_of(spark, [extract_row(), extract_row(Contract=None)]))
    none = stg.where("false").selectExpr("1L contract_key", "contract")
    keys = extend_dimension(none, stg, ["contract"], "contract_key").collect()
    assert {tuple(r) for r in keys} == {(1, "Month-to-month", True), (2, None, True)}
    assert extend_dimension(none, stg.where("false"), ["contract"], "contract_key").count() == 0
