"""Held-out accuracy of the churn model and error bounds of the sketches."""

import math
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.operators import sketches


def test_approx_customers_within_two_percent(spark, odd_dir):
    silver = jobs.silver_rows(spark, odd_dir)
    exact = {r[0]: r[1] for r in silver.groupBy("contract").agg(F.count_distinct("customer_id")).collect()}
    approx = {r.contract: r.approx_customers for r in sketches.approx_customers(silver).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.02 * v


def test_quantiles_rank_within_bound(spark, odd_dir):
    silver = jobs.silver_rows(spark, odd_dir)
    got = {r.contract: r for r in sketches.charge_quantiles(silver).collect()}
    values = {}
    for r in silver.where(F.col("monthly_charges").isNotNull()).select("contract", "monthly_charges").collect():
        values.setdefault(r.contract, []).append(float(r.monthly_charges))
    for contract, vals in values.items():
        vals.sort()
        n = len(vals)
        for p, name in zip(sketches.QUARTILES, ("q25", "q50", "q75", "q90")):
            q = getattr(got[contract], name)
            target = math.ceil(p * n)
            lo = sum(1 for v in vals if v < q) + 1
            hi = sum(1 for v in vals if v <= q)
            assert min(abs(r - target) for r in range(lo, hi + 1)) <= 0.01 * n + 1e-9
