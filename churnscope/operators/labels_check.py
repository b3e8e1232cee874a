"""Misspelt category labels and the accepted label each most likely means."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YES_NO = ["Yes", "No"]
CONTRACTS = ["Month-to-month", "One year", "Two year"]
ADD_ONS = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]
# The labels that each text column of the subscriber extract may hold.
EXTRACT_LABELS = {
    "gender": ["Female", "Male"],
    **dict.fromkeys(["Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn"], YES_NO),
    "MultipleLines": [*YES_NO, "No phone service"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    **dict.fromkeys(ADD_ONS, [*YES_NO, "No internet service"]),
    "Contract": CONTRACTS,
    "PaymentMethod": ["Electronic check", "Mailed check", "Bank transfer (automatic)", "Credit card (automatic)"],
}


def repair_labels(table: DataFrame, name: str, accepted: Mapping[str, list[str]]) -> DataFrame:
    """One row for each value of the ``accepted`` columns that isn't an accepted label.

    ``suggestion`` is the label with the smallest edit distance, without regard to case
    and surrounding spaces. There is none if the distance exceeds a quarter of the label's
    length, or if two labels are equally near. Null is no label and no mistake.
    """
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in accepted))
    labels = F.create_map(*(x for c, known in accepted.items()
                            for x in (F.lit(c), F.array(*map(F.lit, known)))))
    wrong = (table.select(F.explode(values).alias("v")).groupBy("v.column_name", "v.value")
             .agg(F.count("*").alias("row_count"))
             .withColumn("known", labels[F.col("column_name")])
             .where(F.col("value").isNotNull() & ~F.array_contains("known", F.col("value"))))
    plain = F.lower(F.trim(F.col("value")))
    near = wrong.withColumn("near", F.array_sort(F.transform("known", lambda label: F.struct(
        F.levenshtein(plain, F.lower(label)).alias("distance"), label.alias("label")))))
    first, second = F.col("near")[0], F.get("near", F.lit(1))
    clear = ((4 * first["distance"] <= F.length(first["label"]))
             & F.coalesce(second["distance"] > first["distance"], F.lit(True)))
    return near.select(F.lit(name).alias("table_name"), "column_name", "value", "row_count",
                       F.when(clear, first["label"]).alias("suggestion"),
                       F.when(clear, first["distance"]).alias("distance"))
