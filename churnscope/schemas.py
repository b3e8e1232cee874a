"""Column names and types of every layer.

The extract columns, their snake_case names and the gold feature columns are
fixed by the subscriber export format; everything else derives from them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of the subscriber export, in canonical order.
EXTRACT_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
]

# Cleaned (snake_case) name of each extract column, same order; acronyms stay whole.
SILVER_NAMES = {
    "customerID": "customer_id",
    "gender": "gender",
    "SeniorCitizen": "senior_citizen",
    "Partner": "partner",
    "Dependents": "dependents",
    "tenure": "tenure",
    "PhoneService": "phone_service",
    "MultipleLines": "multiple_lines",
    "InternetService": "internet_service",
    "OnlineSecurity": "online_security",
    "OnlineBackup": "online_backup",
    "DeviceProtection": "device_protection",
    "TechSupport": "tech_support",
    "StreamingTV": "streaming_tv",
    "StreamingMovies": "streaming_movies",
    "Contract": "contract",
    "PaperlessBilling": "paperless_billing",
    "PaymentMethod": "payment_method",
    "MonthlyCharges": "monthly_charges",
    "TotalCharges": "total_charges",
    "Churn": "churn",
}

SILVER_COLUMNS = [SILVER_NAMES[c] for c in EXTRACT_COLUMNS]
FEATURE_COLUMNS = ["tenure_bucket", "churn_flag", "revenue_lost"]
GOLD_COLUMNS = SILVER_COLUMNS + FEATURE_COLUMNS
# The declared gold table puts tenure_bucket right after tenure.
DECLARED_GOLD_COLUMNS = (
    SILVER_COLUMNS[: SILVER_COLUMNS.index("tenure") + 1]
    + ["tenure_bucket"]
    + SILVER_COLUMNS[SILVER_COLUMNS.index("tenure") + 1:]
    + ["churn_flag", "revenue_lost"]
)

DEMOGRAPHIC_COLUMNS = ["gender", "senior_citizen", "partner", "dependents"]
FACT_COLUMNS = [
    "customer_id", "customer_key", "contract_key", "payment_key",
    "churn_flag", "monthly_charges", "revenue_lost", "tenure_bucket",
]

MONEY = T.DecimalType(12, 2)

_EXTRACT_TYPES = {"SeniorCitizen": T.IntegerType(), "tenure": T.IntegerType(),
                  "MonthlyCharges": T.DoubleType()}
_SILVER_TYPES = {"tenure": T.IntegerType(), "monthly_charges": MONEY,
                 "total_charges": MONEY}
_FEATURE_TYPES = {"tenure_bucket": T.StringType(), "churn_flag": T.IntegerType(),
                  "revenue_lost": MONEY}


def extract_schema() -> T.StructType:
    """Typed raw extract, as a header-and-type-inferring CSV read gives it."""
    return T.StructType([T.StructField(c, _EXTRACT_TYPES.get(c, T.StringType()))
                         for c in EXTRACT_COLUMNS])


def text_extract_schema() -> T.StructType:
    """The landing table: all 21 extract columns as text."""
    return T.StructType([T.StructField(c, T.StringType()) for c in EXTRACT_COLUMNS])


def silver_schema() -> T.StructType:
    return T.StructType([T.StructField(c, _SILVER_TYPES.get(c, T.StringType()))
                         for c in SILVER_COLUMNS])


def gold_schema(declared_order: bool = False) -> T.StructType:
    types = {**_SILVER_TYPES, **_FEATURE_TYPES}
    cols = DECLARED_GOLD_COLUMNS if declared_order else GOLD_COLUMNS
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in cols])
