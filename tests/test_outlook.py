"""Hotspots, forecasts, ranges, spans of months and merged exports, against plain versions."""

from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from churnscope import jobs
from churnscope.operators import hotspots, periods
from churnscope.plans.reports import CATEGORICAL_ATTRIBUTES
from churnscope.schemas import EXTRACT_COLUMNS
from churnscope.sources import merging
from tests.conftest import extract_frame, extract_row


def plain_hotspots(rows, attributes, share=Fraction(1, 100), excess=Fraction(11, 10)):
    """Every combination counted, large or not."""
    counts = defaultdict(lambda: [0, 0])
    for row in rows:
        held = sorted(f"{a}={row[a]}" for a in attributes if row[a] is not None)
        for size in range(4):
            for group in combinations(held, size):
                counts[group][0] += 1
                counts[group][1] += row["churn_flag"]
    found = []
    for group, (n, c) in counts.items():
        fewer = [counts[part] for size in range(len(group)) for part in combinations(group, size)]
        if group and c and n >= share * len(rows) and all(Fraction(c, n) >= excess * Fraction(b, a) for a, b in fewer):
            found.append((-Fraction(c, n), -n, list(group), c))
    return [(i + 1, group, -n, c) for i, (_, n, group, c) in enumerate(sorted(found))]


@pytest.mark.parametrize("attributes", [CATEGORICAL_ATTRIBUTES, ["contract", "gender"]])
def test_hotspots_equal_a_search_of_all_groups(spark, odd_dir, attributes):
    gold = jobs.gold_rows(spark, odd_dir)
    found = hotspots.churn_hotspots(gold, attributes).orderBy("position").collect()
    assert [tuple(r)[:4] for r in found] == plain_hotspots(gold.collect(), attributes)
    assert found and hotspots.churn_hotspots(gold.where("false"), attributes).count() == 0


def test_ranges_come_with_the_plain_figures(spark, odd_dir):
    found = jobs.churn_rate_ranges(spark, odd_dir)
    rows = found.collect()
    plain = jobs.churn_rate_ratio(spark, odd_dir).collect()
    assert Counter((r[0], r[1], r[4]) for r in rows) == Counter(map(tuple, plain))
    assert all(r.rate_low_pct <= r.churn_rate_pct <= r.rate_high_pct for r in rows)
    assert sorted(rows, key=str) == sorted(jobs.churn_rate_ranges(spark, odd_dir).collect(), key=str)


def test_customers_of_any_months(spark):
    # Made-up events in three months, one without any between them; an empty id is an id.
    sizes = {1: range(0, 30000), 2: range(20000, 60000), 5: range(10)}
    events = [(str(i) if i else "", datetime(2026, m, 1 + i % 28, tzinfo=timezone.utc)) for m, ids in sizes.items() for i in ids]
    frame = spark.createDataFrame(events, "customerID string, changed_at timestamp")

    def spans(rows):
        return {(r.from_month, r.to_month): r.approx_customers
                for r in periods.customers_per_period(periods.monthly_sketches(rows)).collect()}
    found = spans(frame)
    assert len(found) == 6
    for (first, last), estimate in found.items():
        exact = len(set().union(*(ids for m, ids in sizes.items() if first.month <= m <= last.month)))
        assert abs(estimate - exact) <= 0.02 * exact
    assert found[date(2026, 5, 1), date(2026, 5, 1)] == 10
    again = frame.union(frame.limit(5000)).repartition(7)
    assert spans(again) == found
    assert spans(frame.where("changed_at < '2026-03-01'")) == {k: v for k, v in found.items() if k[1].month < 3}


def test_rows_of_several_exports_count_once(spark):
    files = {"a.csv": ["x", "x", "y"], "b.csv": ["x", "z", None], "c.csv": ["x", "x", "x", "y", None], "d.csv": ["x", "x", "y"]}
    parts = [extract_frame(spark, [extract_row(TotalCharges=t) for t in totals]).selectExpr("*", f"'{name}' file_name")
             for name, totals in files.items()]
    typed = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    held = merging.rows_per_file(typed)
    merged = merging.merge_files(held, chunk=2)
    assert merged.columns == [*EXTRACT_COLUMNS, "first_file", "last_file"]
    found = Counter((r.TotalCharges, r.first_file, r.last_file) for r in merged.collect())
    assert found == {("x", "a.csv", "d.csv"): 3, ("y", "a.csv", "d.csv"): 1, ("z", "b.csv", "b.csv"): 1, (None, "b.csv", "c.csv"): 1}
    assert {r.file_name: (r.rows_held, r.rows_added) for r in merging.added_rows(held).collect()} == {
        "a.csv": (3, 3), "b.csv": (3, 2), "c.csv": (5, 1), "d.csv": (3, 0)}
