"""Refreshing the star without renumbering: what once had a key keeps it.

Saved reports and older facts name customers, contracts and payments by key. A
refresh therefore takes the dimensions of the star before it, keeps all their rows,
and numbers only combinations that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from churnscope.operators.numbering import Numbered, dense_number
from churnscope.plans.star import (CONTRACT_COLUMNS, DIMENSIONS, PAYMENT_COLUMNS, SMALL_DIMENSIONS, Star,
                                   fact_churn)
from churnscope.session import run_dir
from churnscope.sources.tables import replace_and_read


def extend_dimension(previous: DataFrame, stg: DataFrame, columns: list[str], key: str) -> DataFrame:
    """``previous`` with the new combinations of ``columns`` in ``stg`` numbered on from its highest key.

    Nulls are equal. ``is_current`` tells whether ``stg`` holds the combination. One that
    went and comes back has its old key. Old and present combinations are brought together
    once, and stored for the two reads that follow. The highest key is noted on the way.
    """
    noted = Observation()
    known = replace_and_read(
        previous.select(key, *columns, F.lit(False).alias("is_current"))
        .union(stg.select(F.lit(None).cast("long"), *columns, F.lit(True)))
        .groupBy(*columns).agg(F.max(key).alias(key), F.max("is_current").alias("is_current"))
        .observe(noted, F.coalesce(F.max(key), F.lit(0)).alias("highest")),
        run_dir(stg.sparkSession, "known_keys"))
    highest = noted.get["highest"]
    numbered = dense_number(known.where(F.col(key).isNull()).select(*columns), columns, key).df
    return (known.where(F.col(key).isNotNull()).select(key, *columns, "is_current")
            .union(numbered.select((F.col(key) + highest).alias(key), *columns, F.lit(True))))


def refresh_keeping_keys(previous: Star, stg: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write dimensions and fact for ``stg`` under ``root``, with the keys of ``previous``.

    ``root`` must not hold ``previous``: a rerun after a stop starts from the same star
    again and so ends with the same keys. Facts match current combinations only.

    The small dimensions are found from the few combinations of all their columns, for
    which ``stg`` is read once.
    """
    few = replace_and_read(stg.select(*CONTRACT_COLUMNS, *PAYMENT_COLUMNS).distinct(),
                           run_dir(stg.sparkSession, "combinations"))
    stored = {name: replace_and_read(extend_dimension(getattr(previous, name),
                                                      few if name in SMALL_DIMENSIONS else stg, columns, key),
                                     f"{root}/{name}")
              for name, (columns, key) in DIMENSIONS.items()}
    current = {name: table.where("is_current").drop("is_current") for name, table in stored.items()}
    small = [Numbered(current[name], current[name].count()) for name in ("dim_contract", "dim_payment")]
    fact = fact_churn(stg, current["dim_customer"], *small)
    return {**stored, "fact_churn": replace_and_read(fact, f"{root}/fact_churn")}


def customers_with_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """The customer dimension with the number of facts of each key."""
    facts = tables["fact_churn"].groupBy("customer_key").agg(F.count("*").alias("fact_rows"))
    return tables["dim_customer"].join(facts, "customer_key", "left").fillna(0, ["fact_rows"])
