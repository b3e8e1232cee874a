"""Profiles of the raw extract and its layers: row counts, schemas, repeated ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from churnscope.functions.money import total_charge_status
from churnscope.operators.cleaning import add_features, clean
from churnscope.operators.local import from_rows
from churnscope.schemas import EXTRACT_COLUMNS


def _layer_counts(extract: DataFrame) -> DataFrame:
    """Bronze, silver and gold row counts from one pass over the extract.

    Silver keeps exactly the rows whose total charge parses and gold adds
    columns only, so both counts come from the same conditional count.
    """
    ok = total_charge_status(F.col("TotalCharges")) == "ok"
    return extract.agg(F.count(F.lit(1)).alias("bronze"), F.count_if(ok).alias("silver"))


def layer_row_counts(extract: DataFrame) -> DataFrame:
    counts = _layer_counts(extract)
    return counts.select(F.explode(F.array(
        F.struct(F.lit("BRONZE").alias("layer"), F.col("bronze").alias("rows")),
        F.struct(F.lit("SILVER").alias("layer"), F.col("silver").alias("rows")),
        F.struct(F.lit("GOLD").alias("layer"), F.col("silver").alias("rows")))).alias("r")
    ).select("r.*")


def table_profile(extract: DataFrame) -> DataFrame:
    """One row per column of bronze, silver and gold with the table's row count."""
    spark = extract.sparkSession
    gold = add_features(clean(extract).silver)
    tables = {"bronze": extract.select(*EXTRACT_COLUMNS).schema,
              "silver": clean(extract).silver.schema, "gold": gold.schema}
    # One row per column: bounded by the schemas, built on the driver.
    columns = from_rows(
        spark, [(t, i + 1, f.name, f.dataType.simpleString())
                for t, schema in tables.items() for i, f in enumerate(schema.fields)],
        StructType([StructField("table_name", StringType()), StructField("column_position", IntegerType()),
                    StructField("column_name", StringType()), StructField("data_type", StringType())]))
    counts = layer_row_counts(extract).select(F.lower("layer").alias("table_name"),
                                              F.col("rows").alias("row_count"))
    return columns.join(F.broadcast(counts), "table_name")


def duplicate_ids(extract: DataFrame) -> DataFrame:
    """Ids in more than one extract row: rows, distinct whole rows and demographic variants.

    Both distinct counts are two-level aggregations (by id and row, then by
    id), each combined map-side, so a hot id never lands whole in one task.
    """
    demo = ["gender", "SeniorCitizen", "Partner", "Dependents"]
    per_row = extract.groupBy(*extract.columns).agg(F.count(F.lit(1)).alias("k"))
    rows = per_row.groupBy("customerID").agg(F.sum("k").alias("rows"),
                                            F.count(F.lit(1)).alias("distinct_rows"))
    variants = (extract.select("customerID", *demo).distinct()
                .groupBy("customerID").agg(F.count(F.lit(1)).alias("demographic_variants")))
    repeated = rows.where(F.col("rows") > 1)
    return repeated.join(variants, "customerID").select(
        F.col("customerID").alias("customer_id"), F.col("rows").cast("long"),
        F.col("distinct_rows").cast("long"), F.col("demographic_variants").cast("long"))
