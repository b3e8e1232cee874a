"""From CSV export lines to named layer and mart tables that later sessions can read.

Each run writes its tables to a folder of its own and then points the names at
them, one after another, so a reader finds either the old table or the new one. A
run that stops before that leaves the names as they were; one that stops while
names are switched is completed by a rerun. Folders of earlier runs stay
until their owner removes them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.quality import quality_report
from churnscope.plans.refresh import build_tables
from churnscope.plans.reports import churn_distribution
from churnscope.plans.star import Star
from churnscope.schemas import GOLD_COLUMNS
from churnscope.sources import csv_lines
from churnscope.sources.tables import write_table

log = logging.getLogger(__name__)

MARTS = ["dim_customer", "dim_contract", "dim_payment", "fact_churn"]


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the table ``name`` show the Parquet files at ``path``, whatever it showed before."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def named_star(spark: SparkSession, database: str = "MARTS") -> Star:
    """The star that ``export_refresh`` stored under names, also in an earlier session."""
    return Star(spark.table(f"{database}.stg_customers"),
                stored={name: spark.table(f"{database}.{name}") for name in MARTS})


def export_refresh(lines: DataFrame, root: str) -> DataFrame:
    """Build, name and check all tables from export lines; their row and rejected counts.

    ``root`` is a new folder for this run. Beside the tables it holds the
    quarantines: lines with the wrong field count or bad numbers, files with a
    bad header, and malformed total charges. Reports read the stored star when
    the setting ``churnscope.starDatabase`` is ``MARTS``.
    """
    spark = lines.sparkSession
    landed = csv_lines.land(lines)
    typed = csv_lines.type_extract(landed.rows)
    raw = f"{root}/raw_customers"
    write_table(typed.rows, raw)
    quarantines = {"bad_numbers": typed.rejected, "bad_lines": landed.line_errors,
                   "bad_files": landed.file_errors}
    for name, rows in quarantines.items():
        write_table(rows, f"{root}/{name}")
    stored = {name: spark.read.parquet(f"{root}/{name}") for name in quarantines}
    rejected = (stored["bad_numbers"].count() + stored["bad_lines"].count()
                + stored["bad_files"].where("is_data").count())
    paths, tables, rows, metrics = build_tables(spark.read.parquet(raw), root, stored=True)

    for layer in ("BRONZE", "SILVER", "GOLD", "MARTS"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    named = {"BRONZE.raw_customers": raw, "SILVER.cleaned_customers": paths["silver"],
             "GOLD.customers_features": paths["gold"], **{f"MARTS.{t}": paths[t] for t in MARTS}}
    for name, path in named.items():
        point_table(spark, name, path)
    spark.sql(f"CREATE OR REPLACE VIEW MARTS.stg_customers AS SELECT {', '.join(GOLD_COLUMNS)} "
              f"FROM parquet.`{paths['gold_export']}`")

    checks = quality_report({n: t for n, t in tables.items() if n != "bronze"}, rows=rows)
    write_table(checks, paths["quality_report"])
    failed = spark.read.parquet(paths["quality_report"]).where("not passed").collect()
    log.info("%d failed checks: %s", len(failed), failed)
    log.info("gold rows by churn label: %s",
             churn_distribution(spark.table("GOLD.customers_features")).collect())

    refused = {"BRONZE.raw_customers": rejected, "SILVER.cleaned_customers": metrics["quarantined"]}
    counts = None
    for name in [*named, "MARTS.stg_customers"]:
        layer, table = name.split(".")
        one = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count",
            F.lit(refused.get(name, 0)).cast("long").alias("rejected_count"))
        counts = one if counts is None else counts.union(one)
    return counts
