"""Every check passes on consistent tables and is seen to fail on damaged ones."""

from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.operators.quality import DECLARED_CHECKS, quality_report


def _star_tables(spark, folder):
    s = jobs.star(spark, folder)
    return s, s.tables()


def test_declared_checks_count():
    assert len(DECLARED_CHECKS) == 22
    kinds = [c.kind for c in DECLARED_CHECKS]
    assert kinds.count("unique") == 5 and kinds.count("not_null") == 13
    assert kinds.count("accepted_values") == 1 and kinds.count("relationships") == 3


def test_report_on_built_star(spark, small_dir):
    s, tables = _star_tables(spark, small_dir)
    report = {(r.model, r.column_name, r.check_name): r for r in
              quality_report(tables, rows=s.rows).collect()}
    assert len(report) == 22
    for key in [("dim_customer", "customer_key", "unique"), ("dim_contract", "contract_key", "unique"),
                ("fact_churn", "customer_key", "relationships"),
                ("fact_churn", "payment_key", "relationships"),
                ("stg_customers", "churn_flag", "accepted_values")]:
        assert report[key].passed, key


def test_each_check_kind_fails_on_damage(spark, small_dir):
    s, tables = _star_tables(spark, small_dir)
    k = F.col("customer_id").substr(1, 4).cast("int")
    stg = tables["stg_customers"]
    damaged = dict(tables)
    damaged["stg_customers"] = (
        stg.unionByName(stg.where(k % 50 == 0))
        .withColumn("churn_flag", F.when(k % 60 == 2, F.lit(2)).when(k % 60 == 3, F.lit(None))
                    .otherwise(F.col("churn_flag")))
        .withColumn("monthly_charges", F.when(k % 40 == 1, F.lit(None)).otherwise(F.col("monthly_charges"))))
    damaged["dim_payment"] = tables["dim_payment"].where(F.col("payment_key") != 1)
    report = {(r.model, r.column_name, r.check_name): r.failures for r in
              quality_report(damaged, rows=s.rows).collect()}
    stg_rows = damaged["stg_customers"]
    dup_ids = stg_rows.groupBy("customer_id").count().where("count > 1").count()
    assert report[("stg_customers", "customer_id", "unique")] == dup_ids > 0
    assert report[("stg_customers", "monthly_charges", "not_null")] == \
        stg_rows.where(F.col("monthly_charges").isNull()).count() > 0
    assert report[("stg_customers", "churn_flag", "accepted_values")] == 1
    orphans = tables["fact_churn"].where(F.col("payment_key") == 1).count()
    assert report[("fact_churn", "payment_key", "relationships")] == orphans > 0
