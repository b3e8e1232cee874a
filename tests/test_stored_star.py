"""Reports read one stored star; jobs with a lasting folder replace their tables."""

import os

import pytest

from churnscope import jobs
from churnscope.plans import reports
from churnscope.plans.star import build_star
from churnscope.session import OUTPUT_ROOT_CONF


@pytest.fixture
def output_root(spark, tmp_path):
    spark.conf.set(OUTPUT_ROOT_CONF, str(tmp_path / "out"))
    yield tmp_path / "out"
    spark.conf.unset(OUTPUT_ROOT_CONF)


@pytest.mark.parametrize("name", ["churn_overall", "churn_by_payment", "segment_kpis", "churn_by_demographics"])
def test_reports_scan_the_stored_star_only(spark, small_dir, name):
    report = getattr(jobs, name)(spark, small_dir)
    assert not any("subscriber_extract" in path for path in report.inputFiles())
    fresh = getattr(reports, name)(build_star(jobs.gold_rows(spark, small_dir)))
    assert sorted(map(str, report.collect())) == sorted(map(str, fresh.collect()))


def test_a_changed_extract_gets_a_new_star(spark, small_dir, tmp_path):
    data = tmp_path / "data"
    os.makedirs(data)
    path = f"{data}/subscriber_extract.parquet"
    extract = jobs.extract(spark, small_dir)
    extract.write.parquet(path)
    before = jobs.churn_overall(spark, str(data)).first().total_customers
    assert jobs.star(spark, str(data)).fact.inputFiles() == jobs.star(spark, str(data)).fact.inputFiles()
    extract.where("tenure > 12").write.mode("overwrite").parquet(path)
    assert jobs.churn_overall(spark, str(data)).first().total_customers < before


def test_a_rerun_replaces_tables_and_a_stream_goes_on(spark, small_dir, output_root):
    rows = [jobs.silver_build(spark, small_dir).count() for _ in range(2)]
    assert rows[0] == rows[1] and os.listdir(output_root) == ["silver_build"]
    merged = [sorted(map(str, jobs.subscriber_upsert(spark, small_dir).collect())) for _ in range(2)]
    assert merged[0] == merged[1]


def test_a_segment_can_be_chosen(spark, small_dir):
    by_name = {r.contract: r for r in jobs.segment_report_all(spark, small_dir).collect()}
    assert jobs.segment_kpis(spark, small_dir, "One year").first().total == by_name["One year"].total
    assert jobs.segment_kpis(spark, small_dir, None).first().total == 0
    ratios = {r.contract: r.ratio_to_base for r in jobs.churn_rate_ratio(spark, small_dir, "One year").collect()}
    assert ratios["One year"] == 1.0


def test_a_kept_star_holds_the_staging_rows_once(spark, small_dir, output_root):
    jobs.top_segment(spark, small_dir)
    (star,) = (path for path in (output_root / "stars").iterdir() if (path / "fact_churn").exists())
    assert sorted(os.listdir(star)) == ["dim_contract", "dim_customer", "dim_payment", "fact_churn", "gold_export"]
