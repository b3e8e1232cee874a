"""Display text for headline figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_label(value: Column) -> Column:
    """An integer with comma thousands separators: 7032 -> ``7,032``."""
    return F.format_number(value.cast("long"), 0)


def percent_label(value: Column) -> Column:
    """A rate with one decimal digit and a percent sign: ``26.6%``."""
    return F.when(value.isNotNull(), F.format_string("%.1f%%", value.cast("double")))


def money_label(value: Column) -> Column:
    """A whole amount with a dollar sign and separators: ``$139,130``."""
    return F.concat(F.lit("$"), F.format_number(value.cast("double"), 0))


def delta_label(value: Column) -> Column:
    """A difference in percentage points: ``16.1pp vs overall``."""
    return F.when(value.isNotNull(), F.format_string("%.1fpp vs overall", value.cast("double")))
