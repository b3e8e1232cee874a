"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``subscriber_extract.parquet``, ``extract_lines.parquet``,
``subscriber_changes.parquet``, ``segment_requests.parquet``) and returns the
result as a DataFrame.

Jobs that report on the star read it stored; the first one builds it from the raw
extract. Jobs that write tables put them under ``churnscope.outputRoot``, where a
rerun replaces them, or without that setting in a fresh folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import (audiences, changes, drift, history, hotspots, labels_check, model, periods,
                                  profile, quality, sketches)
from churnscope.operators.cleaning import add_features, clean
from churnscope.plans import dashboard as dashboard_plan
from churnscope.plans import refresh as refresh_plan
from churnscope.plans import drivers, forecast, lasting_keys, publish, reports
from churnscope.plans.star import Star, build_star, stage
from churnscope.session import output_dir
from churnscope.sources import csv_lines, merging, type_check, warehouse
from churnscope.sources.tables import replace_and_read, table_exists, write_table
from churnscope.streaming import merge, weekly

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching the table's file or folder; a stream source needs a pattern, not a file."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw subscriber extract (the bronze layer as read)."""
    return read_input(spark, data_dir, "subscriber_extract")


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the raw extract, not stored."""
    return clean(extract(spark, data_dir)).silver


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows (silver plus tenure bucket, churn flag, lost revenue), not stored."""
    return add_features(silver_rows(spark, data_dir))


def star(spark: SparkSession, data_dir: str) -> Star:
    """The stored star that reports read.

    It is built from the raw extract on first use, and again when the extract's files
    change. ``churnscope.starRoot`` names the folder of a finished refresh to read
    instead, ``churnscope.starDatabase`` the database in which one was published.
    """
    if root := spark.conf.get("churnscope.starRoot", None):
        return refresh_plan.stored_star(spark, root)
    if database := spark.conf.get("churnscope.starDatabase", None):
        return publish.named_star(spark, database)
    return refresh_plan.kept_star(spark, table_path(data_dir, "subscriber_extract"))


# Reports on the star ---------------------------------------------------------

def churn_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers and churn rate (2 places) over every fact row."""
    return reports.churn_overall(star(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue already lost to churn, the average monthly charge and the loss times 12."""
    return reports.revenue_at_risk(star(spark, data_dir))


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate (2 places) per contract of the contract dimension, highest first."""
    return reports.churn_by_contract(star(spark, data_dir))


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate (2 places) per tenure bucket of the contract dimension, highest first."""
    return reports.churn_by_tenure(star(spark, data_dir))


def churn_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate (2 places) per payment method of the payment dimension, highest first."""
    return reports.churn_by_payment(star(spark, data_dir))


def revenue_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and annual lost revenue per contract, largest first."""
    return reports.revenue_by_contract(star(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: customers, churned, rate to 1 place, monthly and annual loss to whole units."""
    return reports.kpi_summary(star(spark, data_dir))


def churned_vs_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned and retained customers, their total and each share to 1 place."""
    return reports.churned_vs_retained(star(spark, data_dir))


def series_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series: churn percentage per contract to 1 place, highest first."""
    return reports.series_contract(star(spark, data_dir))


def series_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series: churn percentage per tenure bucket to 1 place, in lifecycle order."""
    return reports.series_tenure(star(spark, data_dir))


def series_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series: churn percentage per payment method to 1 place, highest first."""
    return reports.series_payment(star(spark, data_dir))


def series_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series: monthly lost revenue per contract to 2 places, largest first."""
    return reports.series_revenue(star(spark, data_dir))


def segment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contracts a viewer can pick, ascending, with their position."""
    return reports.segment_values(star(spark, data_dir))


def segment_kpis(spark: SparkSession, data_dir: str,
                 seg: str | None = reports.DEFAULT_SEGMENT) -> DataFrame:
    """Headline figures for one contract segment."""
    return reports.segment_kpis(star(spark, data_dir), seg)


def segment_vs_overall(spark: SparkSession, data_dir: str,
                       seg: str | None = reports.DEFAULT_SEGMENT) -> DataFrame:
    """A contract segment's rate, the overall rate and their difference in points."""
    return reports.segment_vs_overall(star(spark, data_dir), seg)


def segment_by_tenure(spark: SparkSession, data_dir: str,
                      seg: str | None = reports.DEFAULT_SEGMENT) -> DataFrame:
    """Churn per tenure bucket inside one contract segment, in lifecycle order."""
    return reports.segment_by_tenure(star(spark, data_dir), seg)


def segment_by_payment(spark: SparkSession, data_dir: str,
                       seg: str | None = reports.DEFAULT_SEGMENT) -> DataFrame:
    """Churn per payment method inside one contract segment, highest rate first."""
    return reports.segment_by_payment(star(spark, data_dir), seg)


def segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of the month-to-month segment with their contract attributes."""
    return reports.segment_filter(star(spark, data_dir))


def segment_report_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment figures and difference from overall for every contract at once."""
    return reports.segment_report_all(star(spark, data_dir))


def segment_drilldown_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored segment request answered with its segment's figures and rate difference."""
    return reports.segment_drilldown_batch(star(spark, data_dir),
                                           read_input(spark, data_dir, "segment_requests"))


def rank_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of the contract, tenure and payment breakdowns ranked by churn rate."""
    return reports.rank_segments(star(spark, data_dir))


def lifecycle_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by tenure bucket placed New, Growing, Loyal, then any other label."""
    return reports.lifecycle_order(star(spark, data_dir))


def top_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment method with the highest churn rate to 1 place."""
    return reports.top_segment(star(spark, data_dir))


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures and the segment difference as display text."""
    return reports.kpi_labels(star(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact with the contract and tenure bucket of its contract key."""
    return reports.star_join(star(spark, data_dir))


def star_join_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact with its contract and payment attributes."""
    return reports.star_join_multi(star(spark, data_dir))


def revenue_loss_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract's lost revenue and its share of all lost revenue."""
    return reports.revenue_loss_share(star(spark, data_dir))


def churn_rate_ratio(spark: SparkSession, data_dir: str, base: str = "Two year") -> DataFrame:
    """Each contract's churn rate and its multiple of the rate of ``base``."""
    return reports.churn_rate_ratio(star(spark, data_dir), base)


def autopay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electronic-check payers against automatic payers pooled, and their rate ratio."""
    return reports.autopay_comparison(star(spark, data_dir))


def churn_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per gender and per senior-citizen value."""
    return reports.churn_by_demographics(star(spark, data_dir))


def churn_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn for every combination of contract, tenure bucket and payment method, with subtotals."""
    return reports.churn_cube(star(spark, data_dir))


# Reports on the gold layer ---------------------------------------------------

def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows per raw churn label, as given."""
    return reports.churn_distribution(gold_rows(spark, data_dir))


def tenure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per exact tenure month."""
    return reports.tenure_curve(gold_rows(spark, data_dir))


def churn_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate for every value of every categorical subscriber attribute."""
    return reports.churn_by_attribute(gold_rows(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten gold rows of six feature columns, lowest customer ids first."""
    return reports.preview_rows(gold_rows(spark, data_dir))


def churn_by_service_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by how many of the six add-on services a customer holds."""
    return drivers.churn_by_service_count(gold_rows(spark, data_dir))


def charge_band_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lost revenue per tenth of the monthly charges."""
    return drivers.charge_band_churn(gold_rows(spark, data_dir))


def contract_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still subscribed after each month of tenure, per contract."""
    return drivers.contract_survival(gold_rows(spark, data_dir))


def churn_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber attributes ranked by how strongly each is associated with churn."""
    return drivers.churn_driver_ranking(gold_rows(spark, data_dir))


def campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining customers to contact for each of the three retention campaigns."""
    return drivers.campaign_targets(gold_rows(spark, data_dir))


def churn_model_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more churn the model's highest-scored tenths hold, among unseen customers."""
    return drivers.churn_model_lift(gold_rows(spark, data_dir))


def churn_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of up to three attribute values whose churn stands out, worst first."""
    return hotspots.churn_hotspots(gold_rows(spark, data_dir), reports.CATEGORICAL_ATTRIBUTES)


def expected_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue that remaining customers may take with them within a year.

    Predicted and actual churn of customers held out of the forecast go to the log.
    """
    gold = gold_rows(spark, data_dir)
    for row in forecast.forecast_check(gold).collect():  # one row a contract
        log.info("held out, contract %s: %d of %d rows churned, %.1f predicted", row["contract"],
                 row["churned"], row["customers"], row["expected_churned"])
    return forecast.expected_revenue_loss(gold)


def churn_rate_ranges(spark: SparkSession, data_dir: str, base: str = "Two year") -> DataFrame:
    """Each contract's churn rate and ratio to the ``base`` contract's, with 95 percent ranges."""
    return forecast.churn_rate_ranges(star(spark, data_dir), base)


def adjusted_churn_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by payment method, plain and as if all had the same mix of contracts and tenure."""
    return forecast.adjusted_churn_by_payment(star(spark, data_dir))


# Layer builds ------------------------------------------------------------------

def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and its quarantine under a fresh run folder; return stored silver."""
    p = refresh_plan.layer_paths(output_dir(spark, "silver_build"))
    refresh_plan.build_silver(extract(spark, data_dir), p["silver"], p["silver_quarantine"])
    return spark.read.parquet(p["silver"])


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, gold and the gold Parquet export under a fresh run folder; return stored gold."""
    p = refresh_plan.layer_paths(output_dir(spark, "gold_build"))
    refresh_plan.build_silver(extract(spark, data_dir), p["silver"], p["silver_quarantine"])
    refresh_plan.build_gold(spark.read.parquet(p["silver"]), p["gold"], p["gold_export"])
    return spark.read.parquet(p["gold"])


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold export and publish stg_customers over it as a view."""
    p = refresh_plan.layer_paths(output_dir(spark, "staging_view"))
    refresh_plan.build_silver(extract(spark, data_dir), p["silver"], p["silver_quarantine"])
    export = refresh_plan.build_gold(spark.read.parquet(p["silver"]), p["gold"], p["gold_export"])
    return refresh_plan.publish_staging(export)


def _stored_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{output_dir(spark, name)}/{name}"
    write_table(getattr(build_star(gold_rows(spark, data_dir)), name), path)
    return spark.read.parquet(path)


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the customer dimension; return it as stored."""
    return _stored_dimension(spark, data_dir, "dim_customer")


def dim_contract_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the contract dimension; return it as stored."""
    return _stored_dimension(spark, data_dir, "dim_contract")


def dim_payment_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the payment dimension; return it as stored."""
    return _stored_dimension(spark, data_dir, "dim_payment")


def _refreshed(spark: SparkSession, data_dir: str, label: str) -> refresh_plan.Refreshed:
    return refresh_plan.refresh(extract(spark, data_dir), output_dir(spark, label))


def fact_churn_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the layers and the star; return the stored churn fact."""
    return refresh_plan.build_tables(extract(spark, data_dir),
                                     output_dir(spark, "fact_churn_build"))[1]["fact_churn"]


def star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole refresh (layers, export, star, checks) and return each table's row count."""
    return _refreshed(spark, data_dir, "star_refresh").row_counts


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh and return the 22 data checks with their failures."""
    return _refreshed(spark, data_dir, "quality_report").quality


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create typed layer tables if absent and load the gold export into gold by name."""
    root = output_dir(spark, "warehouse_load")
    p = refresh_plan.layer_paths(f"{root}/layers")
    refresh_plan.build_silver(extract(spark, data_dir), p["silver"], p["silver_quarantine"])
    export = refresh_plan.build_gold(spark.read.parquet(p["silver"]), p["gold"], p["gold_export"])
    names = warehouse.create_layers(spark, f"{root}/warehouse")
    warehouse.load_by_name(spark, names["gold"], export)
    log.info("rows by layer: %s", {layer: spark.table(name).count() for layer, name in names.items()})
    return spark.table(names["gold"])


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the bronze, silver and gold layers as one table."""
    return profile.layer_row_counts(extract(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each layer's columns (position, name, Spark type) with the layer's row count."""
    return profile.table_profile(extract(spark, data_dir))


def rejected_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows whose total charge is present but not a number (silver quarantine)."""
    return clean(extract(spark, data_dir)).rejected


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every overview figure of the dashboard as (panel, label, value) from one aggregation."""
    return dashboard_plan.dashboard(star(spark, data_dir))


# Data-quality checks -----------------------------------------------------------

def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids occurring more than once in staging, with their counts."""
    return quality.check_unique(star(spark, data_dir).stg, "customer_id").select(
        "customer_id", "n_records")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows without a monthly charge."""
    return quality.check_not_null(star(spark, data_dir).fact, "monthly_charges")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging churn flags outside 0 and 1, with their counts."""
    return quality.check_accepted_values(star(spark, data_dir).stg, "churn_flag", (0, 1))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose payment key has no payment-dimension row."""
    s = star(spark, data_dir)
    return quality.check_relationships(s.fact, "payment_key", s.dim_payment, "payment_key",
                                       s.rows.get("dim_payment"))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated extract ids with their rows, distinct rows and demographic variants."""
    return profile.duplicate_ids(extract(spark, data_dir))


def label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category labels that aren't accepted ones, each with the label it most likely means."""
    requests = read_input(spark, data_dir, "segment_requests")
    return (labels_check.repair_labels(extract(spark, data_dir), "subscriber_extract", labels_check.EXTRACT_LABELS)
            .union(labels_check.repair_labels(requests, "segment_requests",
                                              {"contract": labels_check.CONTRACTS})))


# Audiences -----------------------------------------------------------------------

def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store which customers meet which condition; customers that meet both or either of any two."""
    index = replace_and_read(audiences.audience_index(gold_rows(spark, data_dir)),
                             f"{output_dir(spark, 'audience_overlap')}/audience_index")
    return audiences.audience_overlap(index)


# Approximate figures -------------------------------------------------------------

def approx_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per contract from a sketch, with its error bound."""
    return sketches.approx_customers(silver_rows(spark, data_dir))


def charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of monthly charges per contract."""
    return sketches.charge_quantiles(silver_rows(spark, data_dir))


# CSV export lines ----------------------------------------------------------------

def _landed(spark: SparkSession, data_dir: str) -> csv_lines.Landed:
    return csv_lines.land(read_input(spark, data_dir, "extract_lines"))


def landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export lines as text; write the landing table and both quarantines."""
    root = output_dir(spark, "landing_load")
    landed = _landed(spark, data_dir)
    write_table(landed.line_errors, f"{root}/csv_line_errors")
    write_table(landed.file_errors, f"{root}/csv_file_errors")
    write_table(landed.rows, f"{root}/landing")
    return spark.read.parquet(f"{root}/landing")


def csv_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines with the wrong field count, with the reason."""
    return _landed(spark, data_dir).line_errors


def export_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export file's inferred column types, and whether they agree with those of all files."""
    return type_check.check_types(_landed(spark, data_dir).rows,
                                  f"{output_dir(spark, 'export_type_check')}/file_types")


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export lines into the typed bronze table (replaced each run)."""
    root = output_dir(spark, "bronze_load")
    landed = _landed(spark, data_dir)
    typed = csv_lines.type_extract(landed.rows)
    write_table(typed.rows, f"{root}/bronze")
    write_table(typed.rejected, f"{root}/bronze_rejected")
    bronze = spark.read.parquet(f"{root}/bronze")
    rejected = (spark.read.parquet(f"{root}/bronze_rejected").count()
                + landed.line_errors.count() + landed.file_errors.where("is_data").count())
    log.info("bronze: %d rows, %d columns, %d rejected lines", bronze.count(),
             len(bronze.columns), rejected)
    return bronze


def merge_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping export files into one stored extract; a row that several deliver counts once.

    How many rows each file added is stored beside it, as ``added_rows``.
    """
    root = output_dir(spark, "merge_exports")
    typed = csv_lines.type_extract(_landed(spark, data_dir).rows).rows
    held = replace_and_read(merging.rows_per_file(typed), f"{root}/rows_per_file")
    write_table(merging.added_rows(held), f"{root}/added_rows")
    return replace_and_read(merging.merge_files(held), f"{root}/merged")


def export_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, name and check every layer and mart table from the export lines; their row counts.

    The tables' files go to a new folder in the session's warehouse.
    """
    root = f"{spark.conf.get('spark.sql.warehouse.dir')}/churnscope-{uuid.uuid4().hex[:12]}"
    return publish.export_refresh(read_input(spark, data_dir, "extract_lines"), root)


# Change feed ---------------------------------------------------------------------

def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "subscriber_changes")


def change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with redeliveries removed, in event-time order."""
    return changes.change_log(_changes(spark, data_dir))


def contract_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between contracts, from consecutive change images."""
    return changes.contract_transitions(_changes(spark, data_dir))


def change_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late change events arrive, per day of event time."""
    return changes.lag_summary(_changes(spark, data_dir))


def customers_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers with changes in any span of months, from one stored sketch a month."""
    sketched = replace_and_read(periods.monthly_sketches(_changes(spark, data_dir)),
                                f"{output_dir(spark, 'customers_per_period')}/monthly_sketches")
    return periods.customers_per_period(sketched)


def subscriber_state_as_of(spark: SparkSession, data_dir: str,
                           instant: datetime = datetime(2026, 4, 1, tzinfo=timezone.utc)) -> DataFrame:
    """The subscriber table as it stood at ``instant``."""
    return history.state_as_of(silver_rows(spark, data_dir), _changes(spark, data_dir), instant)


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each subscriber with its period of validity; return the stored table."""
    path = f"{output_dir(spark, 'subscriber_history')}/subscriber_history"
    write_table(history.subscriber_history(silver_rows(spark, data_dir), _changes(spark, data_dir)), path)
    return spark.read.parquet(path)


def monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline churn figures at the end of each month in which a subscriber changed."""
    feed = _changes(spark, data_dir)
    return history.monthly_trend(history.subscriber_history(silver_rows(spark, data_dir), feed), feed)


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, how gold changes when the change feed is merged before the refresh."""
    before = gold_build(spark, data_dir)
    return history.refresh_diff(before, merged_gold(spark, data_dir))


def merged_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows of a second refresh, after the whole change feed was merged."""
    return add_features(history.state_as_of(silver_rows(spark, data_dir), _changes(spark, data_dir)))


def refresh_drift(spark: SparkSession, data_dir: str, limit: float = 0.025) -> DataFrame:
    """How far each gold column's distribution moved when the change feed was merged."""
    root = output_dir(spark, "refresh_drift")
    runs = [replace_and_read(drift.distributions(gold), f"{root}/{name}")
            for name, gold in (("first", gold_rows(spark, data_dir)), ("second", merged_gold(spark, data_dir)))]
    return drift.drift(*runs, limit)


def lasting_key_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star after the change feed with all keys kept; the customer dimension and its facts."""
    root = output_dir(spark, "lasting_key_refresh")
    silver = replace_and_read(history.state_as_of(silver_rows(spark, data_dir), _changes(spark, data_dir)),
                              f"{root}/silver")
    gold = replace_and_read(add_features(silver), f"{root}/gold")
    first = refresh_plan.kept_star(spark, table_path(data_dir, "subscriber_extract"))
    return lasting_keys.customers_with_facts(
        lasting_keys.refresh_keeping_keys(first, stage(gold), f"{root}/star"))


# Streams over the change feed -----------------------------------------------------

def change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed read as a stream of Parquet files."""
    source = read_input(spark, data_dir, "subscriber_changes")
    return spark.readStream.schema(source.schema).parquet(table_glob(data_dir, "subscriber_changes"))


def weekly_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change and churn events per calendar week, counted by a stream over the feed."""
    root = output_dir(spark, "weekly_churn_events")
    query = weekly.start_weekly(change_stream(spark, data_dir), f"{root}/weekly",
                                f"{root}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/weekly")


def _merged(spark: SparkSession, data_dir: str, label: str) -> str:
    root = output_dir(spark, label)
    table = f"{root}/subscribers"
    if not table_exists(spark, merge.kpi_path(table)):  # written last; a restart goes on from it
        merge.initialize(silver_rows(spark, data_dir), table)
    query = merge.start_merge(change_stream(spark, data_dir), table, f"{root}/_checkpoint")
    query.awaitTermination()
    return table


def subscriber_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver merged with the change feed read as a stream: latest image per customer, deletes applied."""
    return merge.current(spark, _merged(spark, data_dir, "subscriber_upsert"))


def live_churn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline churn figures over the merged subscriber state."""
    return merge.live_kpis(spark, _merged(spark, data_dir, "live_churn_kpis"))


def churn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the churn model on all gold rows and score every row."""
    gold = gold_rows(spark, data_dir)
    return model.score(model.train(gold), gold)
