"""Feature expressions of the gold layer and the lifecycle order of buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope.schemas import MONEY

# Tenure bands in months, both ends inclusive; anything else (longer, negative
# or unknown tenure) gets the default label.
TENURE_BANDS: tuple[tuple[int, int, str], ...] = ((0, 12, "New"), (13, 24, "Growing"))
TENURE_DEFAULT = "Loyal"
# Customer lifecycle order of the bucket labels.
LIFECYCLE = ("New", "Growing", "Loyal")


def tenure_bucket(tenure: Column, bands: Sequence[tuple[int, int, str]] = TENURE_BANDS,
                  default: str = TENURE_DEFAULT) -> Column:
    """Label a tenure by the first band containing it; null and negatives get ``default``."""
    expr = None
    for lo, hi, label in bands:
        cond = tenure.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def churn_flag(churn: Column, churned_value: str = "Yes") -> Column:
    """1 when the label is exactly ``churned_value``; ``yes``, ``'Yes '`` and null give 0."""
    return churn.eqNullSafe(F.lit(churned_value)).cast("int")


def revenue_lost(flag: Column, monthly_charges: Column) -> Column:
    """The monthly charge of a churned customer (null if unknown), else 0.00."""
    return F.when(flag == 1, monthly_charges.cast(MONEY)).otherwise(F.lit(0).cast(MONEY))


def yes_no(flag: Column, yes_value: int = 1) -> Column:
    """``Yes`` when the flag equals ``yes_value``; everything else, null included, ``No``."""
    return F.when(flag == yes_value, F.lit("Yes")).otherwise(F.lit("No"))


def lifecycle_rank(label: Column, order: Sequence[str] = LIFECYCLE) -> Column:
    """1-based place of a label in ``order``; null for labels outside it."""
    pos = F.array_position(F.array(*[F.lit(x) for x in order]), label)
    return F.when(pos > 0, pos.cast("int"))
