import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    from churnscope.session import RECOMMENDED_CONF
    builder = (SparkSession.builder.master("local[4]").appName("churnscope-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.driver.memory", "4g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        return odd
    return os.path.join(data_root, "sf0.001")


def extract_row(**changes):
    """One valid extract row (invented values), with ``changes`` applied."""
    row = {
        "customerID": "1234-ABCDE", "gender": "Female", "SeniorCitizen": 0, "Partner": "Yes",
        "Dependents": "No", "tenure": 5, "PhoneService": "Yes", "MultipleLines": "No",
        "InternetService": "DSL", "OnlineSecurity": "No", "OnlineBackup": "Yes",
        "DeviceProtection": "No", "TechSupport": "No", "StreamingTV": "No",
        "StreamingMovies": "No", "Contract": "Month-to-month", "PaperlessBilling": "Yes",
        "PaymentMethod": "Electronic check", "MonthlyCharges": 29.85, "TotalCharges": "149.25",
        "Churn": "No",
    }
    row.update(changes)
    return row


def extract_frame(spark, rows):
    from churnscope.schemas import EXTRACT_COLUMNS, extract_schema
    return spark.createDataFrame([tuple(r[c] for c in EXTRACT_COLUMNS) for r in rows],
                                 extract_schema())
