"""Named layer and mart tables built from CSV export lines."""

from churnscope.plans.publish import export_refresh
from churnscope.schemas import EXTRACT_COLUMNS
from tests.conftest import extract_row


def line(**changes):
    return ",".join(str(extract_row(**changes)[c]) for c in EXTRACT_COLUMNS)


def test_named_tables_are_replaced(spark, tmp_path):
    header = ",".join(EXTRACT_COLUMNS)
    # Made-up files: a good one with a short line, a bad number and a malformed total; one with a bad header.
    files = {"good.csv": [header, line(), line(customerID="2", Churn="Yes"), "", header, "a,b",
                          line(tenure="x"), line(customerID="3", TotalCharges="n/a")],
             "bad.csv": ["one,two", line(), "", "one,two", line()]}
    rows = [(n, k, text) for n, lines in files.items() for k, text in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")

    def counts(run, source):
        return {(r.layer, r.table_name): (r.row_count, r.rejected_count)
                for r in export_refresh(source, f"{tmp_path}/{run}").collect()}

    expected = {("BRONZE", "raw_customers"): (3, 4), ("SILVER", "cleaned_customers"): (2, 1),
                ("GOLD", "customers_features"): (2, 0), ("MARTS", "stg_customers"): (2, 0),
                ("MARTS", "dim_customer"): (2, 0), ("MARTS", "dim_contract"): (1, 0),
                ("MARTS", "dim_payment"): (1, 0), ("MARTS", "fact_churn"): (2, 0)}
    assert counts("first", lines) == expected
    assert counts("again", lines) == expected
    assert counts("fewer", lines.where("line_no != 3"))["MARTS", "stg_customers"] == (1, 0)
    assert [r.customer_id for r in spark.table("marts.fact_churn").collect()] == ["1234-ABCDE"]
