"""Typed layer tables in the catalog and loading a Parquet export into them by name.

Layer namespaces and empty typed tables are created if absent. Loading
matches columns by name, ignoring case and order, casts them to the declared
types and rejects rows without a customer id before they reach the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.schemas import gold_schema, silver_schema, text_extract_schema

LAYERS = {"bronze": text_extract_schema, "silver": silver_schema,
          "gold": lambda: gold_schema(declared_order=True)}


@dataclass
class Loaded:
    table: str
    rejected_rows: int


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_layers(spark: SparkSession, root: str, prefix: str = "churn",
                  table: str = "customers") -> dict[str, str]:
    """Create ``{prefix}_{layer}`` namespaces and typed tables if absent; return their names."""
    names = {}
    for layer, schema in LAYERS.items():
        ns = f"{prefix}_{layer}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}`")
        name = f"`{ns}`.`{table}`"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema())}) USING parquet "
                  f"LOCATION '{root.rstrip('/')}/{layer}'")
        names[layer] = name
    return names


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` taken from ``df`` by name (any case), cast, in declared order."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        col = F.col(f"`{src}`").cast(f.dataType) if src else F.lit(None).cast(f.dataType)
        cols.append(col.alias(f.name))
    return df.select(*cols)


def load_by_name(spark: SparkSession, table: str, export: DataFrame, key: str = "customer_id",
                 on_null_key: str = "reject") -> Loaded:
    """Replace ``table`` with ``export`` matched by column name; rows with a null key are rejected.

    With ``on_null_key="fail"`` a null key raises instead.
    """
    target = spark.table(table).schema
    rows = conform(export, target)
    rejected = rows.where(F.col(key).isNull()).count()
    if rejected and on_null_key == "fail":
        raise ValueError(f"{rejected} rows without {key}")
    rows.where(F.col(key).isNotNull()).write.insertInto(table, overwrite=True)
    return Loaded(table, rejected)
