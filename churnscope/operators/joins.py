"""Joins that stay fast when a key is hot or a side is small.

* ``join_small`` broadcasts a side only when its row count is known and below
  a bound; otherwise it leaves the choice to the planner.
* ``skew_join`` finds keys holding a large share of the left side's rows
  (Spark's frequent-items sketch: one pass, no shuffle, at most
  ``1/support`` candidates) and joins those rows separately against the
  matching right rows: broadcast when that slice is small, salted otherwise.
  The remaining rows take an ordinary shuffle join, so no single task receives
  the hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS_CONF = "churnscope.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
HOT_SUPPORT_CONF = "churnscope.hotKeySupport"
DEFAULT_HOT_SUPPORT = 0.01
SALTS_CONF = "churnscope.hotKeySalts"
DEFAULT_SALTS = 64
_SALT = "_jn_salt"


def max_broadcast_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def join_small(big: DataFrame, small: DataFrame, on, how: str, small_rows: int | None) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting it only when ``small_rows`` is within the bound."""
    if small_rows is not None and small_rows <= max_broadcast_rows(big.sparkSession):
        small = F.broadcast(small)
    return big.join(small, on, how)


def hot_keys(df: DataFrame, key: str, support: float | None = None) -> list:
    """Key values that may hold at least ``support`` of the rows (no value above it is missed)."""
    if support is None:
        support = float(df.sparkSession.conf.get(HOT_SUPPORT_CONF, str(DEFAULT_HOT_SUPPORT)))
    found = df.select(key).stat.freqItems([key], support).collect()[0][0]
    return sorted(v for v in found if v is not None)


def _salted(left: DataFrame, right: DataFrame, key: str, how: str, salts: int) -> DataFrame:
    """Join hot rows by spreading each key over ``salts`` tasks; right rows are replicated."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts))
    left_s = left.withColumn(_SALT, salt.cast("int"))
    right_s = right.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left_s.join(right_s, [key, _SALT], how).drop(_SALT)


def skew_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
              hot: list | None = None) -> DataFrame:
    """Equi-join on ``key`` (null never matches) with hot left keys split off."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    spark = left.sparkSession
    hot = hot_keys(left, key) if hot is None else hot
    if not hot:
        return left.join(right, key, how)
    is_hot: Column = F.col(key).isin(hot)
    right_hot = right.where(is_hot)
    hot_rows = right_hot.count()
    left_hot = left.where(is_hot)
    if hot_rows <= max_broadcast_rows(spark):
        hot_part = left_hot.join(F.broadcast(right_hot), key, how)
    else:
        salts = int(spark.conf.get(SALTS_CONF, str(DEFAULT_SALTS)))
        hot_part = _salted(left_hot, right_hot, key, how, salts)
    cold = F.coalesce(~is_hot, F.lit(True))
    cold_part = left.where(cold).join(right.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
