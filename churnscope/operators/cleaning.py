"""Silver and gold layers of the subscriber extract.

Silver keeps every extract row that has a total charge (nothing is
deduplicated), parses the charges to money, recodes the senior flag and
renames the columns to snake_case in one projection. Rows whose total charge
is present but not a number are split off to a quarantine instead of being
dropped silently. Gold appends the tenure bucket, churn flag and lost revenue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.features import churn_flag, revenue_lost, tenure_bucket, yes_no
from churnscope.functions.money import parse_total_charges, to_money, total_charge_status
from churnscope.schemas import EXTRACT_COLUMNS, SILVER_NAMES

_STATUS = "_total_status"


@dataclass
class Cleaned:
    silver: DataFrame
    rejected: DataFrame


def silver_projection() -> list:
    out = []
    for raw in EXTRACT_COLUMNS:
        name = SILVER_NAMES[raw]
        col = F.col(raw)
        if raw == "SeniorCitizen":
            col = yes_no(col)
        elif raw == "tenure":
            col = col.cast("int")
        elif raw == "MonthlyCharges":
            col = to_money(col)
        elif raw == "TotalCharges":
            col = parse_total_charges(col)
        out.append(col.alias(name))
    return out


def clean(extract: DataFrame) -> Cleaned:
    """Split a typed extract into silver rows and malformed-total quarantine rows."""
    tagged = extract.withColumn(_STATUS, total_charge_status(F.col("TotalCharges")))
    silver = tagged.where(F.col(_STATUS) == "ok").select(*silver_projection())
    rejected = tagged.where(F.col(_STATUS) == "malformed").select(
        F.col("customerID").alias("customer_id"),
        F.col("TotalCharges").cast("string").alias("total_charges_text"))
    return Cleaned(silver, rejected)


def silver(extract: DataFrame) -> DataFrame:
    """Silver rows of a typed extract."""
    return clean(extract).silver


def rejected_charges(extract: DataFrame) -> DataFrame:
    """Extract rows whose TotalCharges is present but not a plain decimal number."""
    return clean(extract).rejected


def add_features(silver_rows: DataFrame) -> DataFrame:
    """Gold: silver plus tenure_bucket, churn_flag and revenue_lost."""
    flag = churn_flag(F.col("churn"))
    return silver_rows.select(
        "*",
        tenure_bucket(F.col("tenure")).alias("tenure_bucket"),
        flag.alias("churn_flag"),
        revenue_lost(flag, F.col("monthly_charges")).alias("revenue_lost"))
