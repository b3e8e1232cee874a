"""Approximate distinct counts and quantiles with Spark's mergeable sketches.

Both aggregate partially on every task and merge small sketches, so a hot
group costs one sketch per task instead of a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 2% error is four standard deviations.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUARTILES = (0.25, 0.5, 0.75, 0.9)


def approx_customers(silver: DataFrame, by: str = "contract", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customer ids per ``by`` value (null is its own group)."""
    return silver.groupBy(by).agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"))


def charge_quantiles(silver: DataFrame, by: str = "contract",
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and 90th percentile of monthly charges per ``by`` value."""
    q = F.percentile_approx(F.col("monthly_charges").cast("double"), list(QUARTILES), accuracy)
    agg = (silver.where(F.col("monthly_charges").isNotNull()).groupBy(by)
           .agg(q.alias("q")))
    names = [f"q{int(p * 100)}" for p in QUARTILES]
    return agg.select(by, *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
