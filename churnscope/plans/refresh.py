"""The layer refresh: raw extract to a tested star, every table replaced.

bronze -> silver (+ quarantine) -> gold -> Parquet export -> stg_customers
view -> dimensions -> fact -> quality report. Each layer is written with
``overwrite`` and the next layer reads the stored table, which cuts lineage
and makes a rerun, or a rerun after a stop part-way, end with the same tables
and counts.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.operators.cleaning import add_features, clean
from churnscope.operators.local import from_rows
from churnscope.operators.quality import quality_report
from churnscope.operators.numbering import Numbered
from churnscope.plans.star import Star, build_star, fact_churn, read_star, stage
from churnscope.schemas import EXTRACT_COLUMNS
from churnscope.session import OUTPUT_ROOT_CONF, output_dir, shared_dir
from churnscope.sources.tables import file_version, publish_view, replace_and_read, table_exists, write_table

log = logging.getLogger(__name__)

STAR_TABLES = ["stg_customers", "dim_customer", "dim_contract", "dim_payment", "fact_churn"]
STAR_COUNTS = T.StructType([T.StructField("root", T.StringType()), T.StructField("table", T.StringType()),
                            T.StructField("rows", T.LongType())])
WRITTEN_TABLES = ["bronze", "silver", "gold", *STAR_TABLES]


@dataclass
class Refreshed:
    paths: dict[str, str]
    row_counts: DataFrame
    quality: DataFrame
    metrics: dict


def layer_paths(root: str) -> dict[str, str]:
    names = ["bronze", "silver", "silver_quarantine", "gold", "gold_export", "dim_customer",
             "dim_contract", "dim_payment", "fact_churn", "quality_report"]
    return {n: f"{root.rstrip('/')}/{n}" for n in names}


def build_silver(extract: DataFrame, silver_path: str, quarantine_path: str) -> dict:
    """Write silver and its quarantine; return the row counts before and after cleaning."""
    cleaned = clean(extract)
    write_table(cleaned.silver, silver_path)
    write_table(cleaned.rejected, quarantine_path)
    spark = extract.sparkSession
    counts = {"rows_in": extract.count(),
              "rows_out": spark.read.parquet(silver_path).count(),
              "quarantined": spark.read.parquet(quarantine_path).count()}
    log.info("silver: %s", counts)
    return counts


def build_gold(silver: DataFrame, gold_path: str, export_path: str) -> DataFrame:
    """Write gold and replace its Parquet export (copied from the stored table)."""
    write_table(add_features(silver), gold_path)
    spark = silver.sparkSession
    write_table(spark.read.parquet(gold_path), export_path)
    return spark.read.parquet(export_path)


def publish_staging(export: DataFrame, name: str = "stg_customers") -> DataFrame:
    """stg_customers: a view over the gold export, 24 named columns in fixed order."""
    return publish_view(stage(export), name)


def build_tables(extract: DataFrame, root: str,
                 stored: bool = False) -> tuple[dict, dict, dict, dict]:
    """Write the layers and the star under ``root``; their paths, tables, key counts and metrics.

    With ``stored``, ``extract`` is read from a stored table, which then serves as bronze.
    """
    spark = extract.sparkSession
    p = layer_paths(root)
    bronze = extract.select(*EXTRACT_COLUMNS)
    if not stored:
        write_table(bronze, p["bronze"])
        bronze = spark.read.parquet(p["bronze"])
    metrics = build_silver(bronze, p["silver"], p["silver_quarantine"])
    export = build_gold(spark.read.parquet(p["silver"]), p["gold"], p["gold_export"])
    stg = publish_staging(export)
    tables, rows = store_star(stg, p)
    return p, {"bronze": bronze, **tables}, rows, metrics


def store_star(stg: DataFrame, p: dict[str, str]) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write the dimensions and the fact of ``stg`` to their paths in ``p``; the star's tables and key counts."""
    spark = stg.sparkSession
    star = build_star(stg)
    for name in ("dim_customer", "dim_contract", "dim_payment"):
        write_table(getattr(star, name), p[name])
    # The fact reads the stored dimensions, so both hold the same keys.
    stored = {n: spark.read.parquet(p[n]) for n in ("dim_customer", "dim_contract", "dim_payment")}
    fact = fact_churn(stg, stored["dim_customer"],
                      Numbered(stored["dim_contract"], star.rows["dim_contract"]),
                      Numbered(stored["dim_payment"], star.rows["dim_payment"]))
    write_table(fact, p["fact_churn"])
    return {"stg_customers": stg, **stored, "fact_churn": spark.read.parquet(p["fact_churn"])}, star.rows


def refresh(extract: DataFrame, root: str) -> Refreshed:
    """Run the whole chain from a raw extract into Parquet tables under ``root``."""
    spark = extract.sparkSession
    p, written, rows, metrics = build_tables(extract, root)
    bronze, tables = written["bronze"], {n: t for n, t in written.items() if n != "bronze"}
    write_table(quality_report(tables, rows=rows), p["quality_report"])
    quality = spark.read.parquet(p["quality_report"])
    sources = {"bronze": bronze, "silver": spark.read.parquet(p["silver"]),
               "gold": spark.read.parquet(p["gold"]), **tables}
    counts = None
    for name in WRITTEN_TABLES:
        one = sources[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    paths = dict(p, stg_customers=p["gold_export"])
    return Refreshed(paths, counts, quality, metrics)


def kept_star(spark: SparkSession, extract_path: str) -> Star:
    """The stored star of the raw extract at ``extract_path``, which all reports read.

    It is built on first use and again when the extract's files change. Of the layers
    below it only the staging rows are stored, once. A star counts as stored once its
    row counts are, so a run that stopped part-way leaves none.
    """
    folder = output_dir(spark, "stars") if spark.conf.get(OUTPUT_ROOT_CONF, None) else shared_dir(spark)
    known = f"{folder.rstrip('/')}/star-{file_version(spark, extract_path)}"
    if not table_exists(spark, known):
        root = f"{known}-{uuid.uuid4().hex[:12]}"
        p = layer_paths(root)
        gold = add_features(clean(spark.read.parquet(extract_path)).silver)
        _, rows = store_star(replace_and_read(stage(gold), p["gold_export"]), p)
        counts = from_rows(spark, [(root, table, n) for table, n in rows.items()], STAR_COUNTS)
        write_table(counts.coalesce(1), known)
    counts = spark.read.parquet(known).collect()  # one row for each dimension
    star = stored_star(spark, counts[0]["root"])
    star.rows.update({r["table"]: r["rows"] for r in counts})
    return star


def stored_star(spark: SparkSession, root: str) -> Star:
    """The star that ``refresh`` wrote under ``root``."""
    paths = layer_paths(root)
    paths["stg_customers"] = paths["gold_export"]
    return read_star(spark, {n: paths[n] for n in STAR_TABLES})
