"""Physical plans: no Python in the row path, small dimensions broadcast, pruned scans."""

from churnscope import jobs
from churnscope.operators.numbering import dense_number
from churnscope.plans.star import CUSTOMER_COLUMNS, build_star


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_udfs(spark, small_dir):
    for job in (jobs.churn_by_contract, jobs.dashboard_refresh, jobs.churn_cube, jobs.kpi_labels,
                jobs.landing_load, jobs.contract_transitions):
        text = plan(job(spark, small_dir))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


def test_small_dimensions_are_broadcast(spark, small_dir):
    text = plan(jobs.churn_by_contract(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.churn_distribution(spark, small_dir)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    schema = text[text.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].split(">")[0]
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["Churn", "TotalCharges"]


def test_numbering_has_no_single_partition_exchange(spark, small_dir):
    stg = jobs.star(spark, small_dir).stg
    numbered = dense_number(stg.select(*CUSTOMER_COLUMNS).distinct(), CUSTOMER_COLUMNS, "k")
    assert "SinglePartition" not in plan(numbered.df)
    spark.conf.set("churnscope.numberInOneTaskMaxRows", "10")
    try:
        over_bound = dense_number(stg.select(*CUSTOMER_COLUMNS).distinct(), CUSTOMER_COLUMNS, "k",
                                  expect_small=True)
    finally:
        spark.conf.unset("churnscope.numberInOneTaskMaxRows")
    assert "SinglePartition" not in plan(over_bound.df)


def test_numbering_in_one_task_only_below_the_bound(spark, small_dir):
    stg = jobs.star(spark, small_dir).stg
    numbered = dense_number(stg.select("contract", "tenure_bucket").distinct(),
                            ["contract", "tenure_bucket"], "k", expect_small=True)
    assert numbered.rows <= 100_000


def test_facts_are_scanned_once_for_all_breakdowns(spark, small_dir):
    for job in (jobs.dashboard_refresh, jobs.rank_segments, jobs.churn_cube):
        scans = [line for line in plan(job(spark, small_dir)).splitlines() if "FileScan parquet" in line]
        assert sum("churn_flag" in line for line in scans) == 1, job.__name__


def test_fact_takes_small_keys_before_it_meets_the_customers(spark, small_dir):
    fact = build_star(jobs.gold_rows(spark, small_dir)).fact
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    outermost = next(line for line in plan.splitlines() if "Join " in line)
    assert "customer_id" in outermost and "payment_method" not in outermost
