"""Exact money and rate arithmetic.

Money is ``decimal(12,2)``. Rates and ratios are rounded half-up once, from
integer counts or cents, with no floating point in between: a float rate can
land on the wrong side of a .5 tie, and a decimal division already rounds at
its own scale, so rounding it again could round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope.schemas import MONEY

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

WIDE = "decimal(38,0)"


def to_money(col: Column) -> Column:
    """Cast text or a number to ``decimal(12,2)``, half-up; null stays null."""
    return col.cast(MONEY)


def total_charge_text(col: Column) -> Column:
    """TotalCharges as text with leading and trailing U+0020 spaces removed."""
    return F.trim(col.cast("string"))


def total_charge_status(col: Column) -> Column:
    """``missing``, ``ok`` or ``malformed`` for a TotalCharges value.

    Null, empty or NaN (any case) is missing; a plain decimal number that fits
    the money type is ok; anything else (``n/a``, a tab, ``1,982.26``) is
    malformed and belongs in quarantine.
    """
    text = total_charge_text(col)
    return (F.when(text.isNull() | (text == "") | (F.lower(text) == "nan"), F.lit("missing"))
            .when(text.rlike(PLAIN_DECIMAL) & text.try_cast(MONEY).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("malformed")))


def parse_total_charges(col: Column) -> Column:
    """TotalCharges as money, rounded half-up to cents; null unless status is ok."""
    text = total_charge_text(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(MONEY))


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of two non-negative ``decimal(38,0)`` values."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def half_up_quotient(num: Column, den: Column, digits: int, num_scale: int = 0) -> Column:
    """``round_half_up(num / den, digits)`` as a double, exact; null when den is 0 or null.

    ``num`` may be a decimal with ``num_scale`` fractional digits (money in
    cents is ``num_scale=2``); ``den`` is an integer count.
    """
    top = (num * F.lit(10 ** num_scale)).cast(WIDE) * F.lit(10 ** digits).cast(WIDE)
    bottom = den.cast(WIDE) * F.lit(10 ** num_scale).cast(WIDE)
    two = F.lit(2).cast(WIDE)
    q = _floor_div(two * F.abs(top) + F.abs(bottom), two * F.abs(bottom))
    sign = F.signum(top) * F.signum(bottom)
    return F.when(bottom != 0, (sign * q / F.lit(10 ** digits)).cast("double"))


def rate_pct(churned: Column, customers: Column, digits: int) -> Column:
    """``100 * churned / customers`` rounded half-up to ``digits``; null when empty."""
    return half_up_quotient(churned.cast(WIDE) * F.lit(100).cast(WIDE), customers, digits)


def ratio_of_rates(c1: Column, n1: Column, c2: Column, n2: Column, digits: int) -> Column:
    """``(c1/n1) / (c2/n2)`` from unrounded rates, half-up; null if either is undefined or 0."""
    num = c1.cast(WIDE) * n2.cast(WIDE)
    den = n1.cast(WIDE) * c2.cast(WIDE)
    return F.when((n1 != 0) & (n2 != 0), half_up_quotient(num, den, digits))


def share_pct(part: Column, whole: Column, digits: int) -> Column:
    """``100 * part / whole`` for money values, half-up; null when whole is 0."""
    part_cents = (part * F.lit(100)).cast(WIDE)
    whole_cents = (whole * F.lit(100)).cast(WIDE)
    return half_up_quotient(part_cents * F.lit(100).cast(WIDE), whole_cents, digits)


def money_round(amount: Column, digits: int) -> Column:
    """Round an exact decimal amount half-up and return a double."""
    return F.round(amount, digits).cast("double")


def mean_money(total: Column, count: Column, digits: int = 2) -> Column:
    """Mean of money values, ``total / count`` half-up to ``digits``, exact."""
    return half_up_quotient(total, count, digits, num_scale=2)
