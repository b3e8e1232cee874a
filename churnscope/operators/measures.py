"""Churn measures: n customers, c churned, L lost monthly revenue.

Every report aggregates the same three sums, so grouping is one partial
(map-side) plus one final aggregation whatever the breakdown, and a hot
segment costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.money import money_round, rate_pct

N, C, L = "n", "c", "L"


def measures() -> list[Column]:
    return [F.count(F.lit(1)).alias(N),
            F.sum("churn_flag").cast("long").alias(C),
            F.sum("revenue_lost").alias(L)]


def summarize(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n, c and L per group of ``by``, or one row over all rows."""
    return df.groupBy(*by).agg(*measures()) if by else df.agg(*measures())


def rate(digits: int, churned: str = C, customers: str = N) -> Column:
    return rate_pct(F.col(churned), F.col(customers), digits)


def lost(digits: int, scale: int = 1) -> Column:
    amount = F.col(L) if scale == 1 else F.col(L) * F.lit(scale)
    return money_round(amount, digits)


def ranked(df: DataFrame, metric: str, label: str, position: str = "position") -> DataFrame:
    """Add a 1-based position: ``metric`` descending, ties by ``label`` ascending.

    Used on grouped report rows, whose number is bounded by the distinct
    values of a dimension.
    """
    w = Window.orderBy(F.col(metric).desc_nulls_last(), F.col(label).asc_nulls_last())
    return df.withColumn(position, F.row_number().over(w).cast("int"))


def delta_points(segment_pct: Column, overall_pct: Column) -> Column:
    """Difference of two rates already rounded to one place, exact, to one place."""
    return F.round(segment_pct.cast("decimal(10,1)") - overall_pct.cast("decimal(10,1)"), 1).cast("double")
