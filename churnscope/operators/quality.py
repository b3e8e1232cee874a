"""Declarative data-quality checks on the built tables.

A check selects offending rows and passes when there are none. The single
checks return those rows; ``quality_report`` counts the failures of all
declared checks, fusing each table's not-null and accepted-value checks into
one aggregation and pre-aggregating foreign keys before the orphan anti-join,
so a hot key is one row per task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.joins import join_small


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # unique | not_null | accepted_values | relationships
    values: tuple = ()
    parent: str = ""
    parent_column: str = ""


def _checks() -> list[Check]:
    out = [Check("stg_customers", "customer_id", "unique")]
    out += [Check("stg_customers", c, "not_null") for c in ("customer_id", "churn_flag", "monthly_charges")]
    out += [Check("stg_customers", "churn_flag", "accepted_values", (0, 1))]
    for c in ("customer_key", "customer_id"):
        out += [Check("dim_customer", c, "unique"), Check("dim_customer", c, "not_null")]
    out += [Check("dim_contract", "contract_key", "unique")]
    out += [Check("dim_contract", c, "not_null") for c in ("contract_key", "contract", "tenure_bucket")]
    out += [Check("dim_payment", "payment_key", "unique")]
    out += [Check("dim_payment", c, "not_null") for c in ("payment_key", "payment_method")]
    out += [Check("fact_churn", c, "not_null") for c in ("customer_id", "churn_flag", "monthly_charges")]
    out += [Check("fact_churn", k, "relationships", parent=p, parent_column=k)
            for k, p in (("customer_key", "dim_customer"), ("contract_key", "dim_contract"),
                         ("payment_key", "dim_payment"))]
    return out


# The declared checks of the star: 22 in all.
DECLARED_CHECKS: list[Check] = _checks()


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-null value occurring more than once, with its row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per non-null value outside ``values``, with its row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(F.col(column).alias("value_field"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                        parent_rows: int | None = None) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    return join_small(child.where(F.col(column).isNotNull()), keys,
                      F.col(column) == F.col("_parent_key"), "left_anti", parent_rows)


def _count_row(model: str, column: str, kind: str, failures) -> F.Column:
    return F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.lit(kind).alias("check_name"), failures.cast("long").alias("failures"))


def _fused(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Not-null and accepted-value failures of one table in one aggregation."""
    aggs = []
    for i, ch in enumerate(checks):
        col = F.col(ch.column)
        if ch.kind == "not_null":
            aggs.append(F.count_if(col.isNull()).alias(f"f{i}"))
        else:
            outside = F.when(col.isNotNull() & ~col.isin(list(ch.values)), col)
            aggs.append(F.count_distinct(outside).alias(f"f{i}"))
    agg = df.agg(*aggs)
    rows = [_count_row(ch.model, ch.column, ch.kind, F.col(f"f{i}")) for i, ch in enumerate(checks)]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _unique_failures(df: DataFrame, ch: Check) -> DataFrame:
    dup = check_unique(df.select(ch.column), ch.column)
    return dup.agg(F.count(F.lit(1)).alias("f")).select(
        _count_row(ch.model, ch.column, ch.kind, F.col("f")).alias("r")).select("r.*")


def _orphan_failures(child: DataFrame, parent: DataFrame, ch: Check, parent_rows) -> DataFrame:
    per_key = (child.where(F.col(ch.column).isNotNull()).groupBy(ch.column)
               .agg(F.count(F.lit(1)).alias("_rows")))
    orphans = check_relationships(per_key, ch.column, parent, ch.parent_column, parent_rows)
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("f")).select(
        _count_row(ch.model, ch.column, ch.kind, F.col("f")).alias("r")).select("r.*")


def quality_report(tables: dict[str, DataFrame], checks: list[Check] | None = None,
                   rows: dict[str, int] | None = None) -> DataFrame:
    """(model, column_name, check_name, failures, passed) for every check."""
    checks = checks or DECLARED_CHECKS
    rows = rows or {}
    parts: list[DataFrame] = []
    for model in dict.fromkeys(ch.model for ch in checks):
        mine = [ch for ch in checks if ch.model == model]
        fused = [ch for ch in mine if ch.kind in ("not_null", "accepted_values")]
        if fused:
            parts.append(_fused(tables[model], fused))
        for ch in mine:
            if ch.kind == "unique":
                parts.append(_unique_failures(tables[model], ch))
            elif ch.kind == "relationships":
                parts.append(_orphan_failures(tables[model], tables[ch.parent], ch,
                                              rows.get(ch.parent)))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)
