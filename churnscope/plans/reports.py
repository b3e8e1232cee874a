"""Churn and revenue reports over the star and the gold layer.

Each report is a lazy DataFrame: join what it needs, aggregate n, c and L,
then derive rounded figures. Counts are ``bigint``; rates and money are
rounded half-up exactly and returned as ``double``. Segment values are
compared as column literals, so quotes or odd characters in a requested
segment are ordinary text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.features import lifecycle_rank
from churnscope.functions.labels import count_label, delta_label, money_label, percent_label
from churnscope.functions.money import mean_money, money_round, ratio_of_rates, share_pct
from churnscope.operators.joins import join_small, skew_join
from churnscope.operators.measures import C, L, N, delta_points, lost, rate, ranked, summarize
from churnscope.plans.star import (Star, contract_facts, contract_payment_facts, payment_facts,
                                   segment)

DEFAULT_SEGMENT = "Month-to-month"
BREAKDOWNS = {"contract": contract_facts, "tenure_bucket": contract_facts,
              "payment_method": payment_facts}


def _by(star: Star, by: str) -> DataFrame:
    return summarize(BREAKDOWNS[by](star), [by])


# Headline figures -----------------------------------------------------------

def churn_overall(star: Star) -> DataFrame:
    return summarize(star.measures).select(
        F.col(N).alias("total_customers"), F.col(C).alias("churned_customers"),
        rate(2).alias("churn_rate_pct"))


def revenue_at_risk(star: Star) -> DataFrame:
    agg = star.measures.agg(F.sum("revenue_lost").alias(L),
                        F.sum("monthly_charges").alias("charges"),
                        F.count("monthly_charges").alias("charged"))
    return agg.select(lost(2).alias("total_revenue_lost"),
                      mean_money(F.col("charges"), F.col("charged")).alias("avg_monthly_charge"),
                      lost(2, 12).alias("annualized_revenue_lost"))


def kpi_summary(star: Star) -> DataFrame:
    return summarize(star.measures).select(
        F.col(N).alias("total"), F.col(C).alias("churned"), rate(1).alias("churn_pct"),
        lost(0).alias("monthly_lost"), lost(0, 12).alias("annual_lost"))


def churned_vs_retained(star: Star) -> DataFrame:
    s = summarize(star.measures)
    churned, retained = F.col(C), F.col(N) - F.col(C)
    total = churned + retained
    return s.select(churned.alias("churned"), retained.alias("retained"), total.alias("total")).select(
        "churned", "retained", "total",
        rate(1, "churned", "total").alias("churned_pct"),
        rate(1, "retained", "total").alias("retained_pct"))


# Breakdowns -----------------------------------------------------------------

def churn_by(star: Star, by: str) -> DataFrame:
    """Customers, churned and rate(2) per value of ``by``, highest rate first."""
    return _by(star, by).select(by, F.col(N).alias("total_customers"), F.col(C).alias("churned"),
                                rate(2).alias("churn_rate_pct")).orderBy(
        F.col("churn_rate_pct").desc_nulls_last(), F.col(by).asc_nulls_last())


def churn_by_contract(star: Star) -> DataFrame:
    return churn_by(star, "contract")


def churn_by_tenure(star: Star) -> DataFrame:
    return churn_by(star, "tenure_bucket")


def churn_by_payment(star: Star) -> DataFrame:
    return churn_by(star, "payment_method")


def revenue_by_contract(star: Star) -> DataFrame:
    return _by(star, "contract").select(
        "contract", lost(2).alias("monthly_revenue_lost"),
        lost(2, 12).alias("annual_revenue_lost")).orderBy(
        F.col("monthly_revenue_lost").desc_nulls_last(), F.col("contract").asc_nulls_last())


def series(star: Star, by: str) -> DataFrame:
    """Chart series: churn percentage to one place, highest first."""
    return _by(star, by).select(by, rate(1).alias("churn_pct")).orderBy(
        F.col("churn_pct").desc_nulls_last(), F.col(by).asc_nulls_last())


def series_contract(star: Star) -> DataFrame:
    return series(star, "contract")


def series_payment(star: Star) -> DataFrame:
    return series(star, "payment_method")


def with_lifecycle_position(df: DataFrame, label: str) -> DataFrame:
    """Position 1, 2, 3 for New, Growing, Loyal; other labels after them in text order."""
    known = lifecycle_rank(F.col(label))
    w = Window.orderBy(F.coalesce(known, F.lit(1 << 30)), F.col(label).asc_nulls_last())
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def series_tenure(star: Star) -> DataFrame:
    s = _by(star, "tenure_bucket").select("tenure_bucket", rate(1).alias("churn_pct"))
    return s.withColumn("position", lifecycle_rank(F.col("tenure_bucket"))).orderBy("position")


def series_revenue(star: Star) -> DataFrame:
    return _by(star, "contract").select("contract", lost(2).alias("monthly_lost")).orderBy(
        F.col("monthly_lost").desc_nulls_last(), F.col("contract").asc_nulls_last())


def lifecycle_order(star: Star) -> DataFrame:
    return churn_by_tenure(star).withColumn(
        "position", lifecycle_rank(F.col("tenure_bucket"))).orderBy("position")


EVERYTHING = "everything"


def keyed_totals(star: Star, how: str) -> DataFrame:
    """n, c and L per contract and payment key, with the attributes of both.

    Facts are added up by their keys first, so the joins and whatever is rolled
    up from here see only as many rows as there are pairs of keys.
    """
    totals = summarize(star.measure_fact, ["contract_key", "payment_key"])
    for name, key in (("dim_contract", "contract_key"), ("dim_payment", "payment_key")):
        small = star.small_dimension(name)
        totals = join_small(totals, small.df.withColumn(f"in_{name}", F.lit(True)), key, how, small.rows)
    return totals


def breakdown_totals(star: Star) -> DataFrame:
    """n, c and L per ``dimension`` and ``label`` of the three breakdowns, and over everything.

    A breakdown leaves out facts without a row in its dimension; the total has them.
    """
    def part(dimension: str, label: F.Column, held: F.Column) -> F.Column:
        return F.struct(F.lit(dimension).alias("dimension"), label.alias("label"), held.alias("held"))

    parts = F.explode(F.array(
        part(EVERYTHING, F.lit(None).cast("string"), F.lit(True)),
        part("contract", F.col("contract"), F.col("in_dim_contract")),
        part("tenure_bucket", F.col("tenure_bucket"), F.col("in_dim_contract")),
        part("payment_method", F.col("payment_method"), F.col("in_dim_payment"))))
    return (keyed_totals(star, "left").select(N, C, L, parts.alias("part")).where("part.held")
            .groupBy("part.dimension", "part.label").agg(*(F.sum(m).alias(m) for m in (N, C, L))))


def rank_segments(star: Star) -> DataFrame:
    """Every breakdown's segments ranked by churn rate within the breakdown."""
    rows = breakdown_totals(star).where(F.col("dimension") != EVERYTHING).select(
        "dimension", "label", rate(2).alias("churn_rate_pct"))
    w = Window.partitionBy("dimension").orderBy(F.col("churn_rate_pct").desc_nulls_last(),
                                                F.col("label").asc_nulls_last())
    return rows.withColumn("position", F.row_number().over(w).cast("int"))


def top_segment(star: Star) -> DataFrame:
    """The payment method with the highest one-place rate; ties to the smallest method."""
    return series_payment(star).where(F.col("churn_pct").isNotNull()).orderBy(
        F.col("churn_pct").desc(), F.col("payment_method").asc_nulls_last()).limit(1)


def revenue_loss_share(star: Star) -> DataFrame:
    rows = _by(star, "contract")
    whole = F.sum(L).over(Window.partitionBy())
    return rows.select("contract", lost(2).alias("monthly_revenue_lost"),
                       share_pct(F.col(L), whole, 1).alias("share_pct")).orderBy(
        F.col("monthly_revenue_lost").desc_nulls_last(), F.col("contract").asc_nulls_last())


def churn_rate_ratio(star: Star, base: str = "Two year") -> DataFrame:
    rows = _by(star, "contract")
    everything = Window.partitionBy()
    base_n = F.max(F.when(F.col("contract") == F.lit(base), F.col(N))).over(everything)
    base_c = F.max(F.when(F.col("contract") == F.lit(base), F.col(C))).over(everything)
    return rows.select("contract", rate(2).alias("churn_rate_pct"),
                       ratio_of_rates(F.col(C), F.col(N), base_c, base_n, 2).alias("ratio_to_base"))


def autopay_comparison(star: Star, electronic: str = "Electronic check",
                       automatic_suffix: str = "(automatic)") -> DataFrame:
    facts = payment_facts(star)
    is_e = F.col("payment_method") == F.lit(electronic)
    is_a = F.col("payment_method").endswith(automatic_suffix)
    agg = facts.agg(F.count_if(is_e).alias("en"),
                    F.sum(F.when(is_e, F.col("churn_flag"))).cast("long").alias("ec"),
                    F.count_if(is_a).alias("an"),
                    F.sum(F.when(is_a, F.col("churn_flag"))).cast("long").alias("ac"))
    return agg.select(
        F.col("en").alias("e_customers"), F.coalesce("ec", F.lit(0)).alias("e_churned"),
        rate(1, "ec", "en").alias("e_rate_pct"),
        F.col("an").alias("a_customers"), F.coalesce("ac", F.lit(0)).alias("a_churned"),
        rate(1, "ac", "an").alias("a_rate_pct"),
        ratio_of_rates(F.col("ec"), F.col("en"), F.col("ac"), F.col("an"), 2).alias("ratio"))


def churn_by_demographics(star: Star) -> DataFrame:
    """Rate by gender and by senior_citizen of the customer dimension.

    Facts are first reduced to one row per customer_key (map-side combined, so
    a hot customer is one row per task), which makes the join to the large
    customer dimension one-to-one.
    """
    per_key = summarize(star.fact, ["customer_key"])
    joined = skew_join(per_key, star.dim_customer.select("customer_key", "gender", "senior_citizen"),
                       "customer_key", "inner", hot=[])
    stacked = joined.select(F.explode(F.array(
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("value")),
        F.struct(F.lit("senior_citizen").alias("dimension"),
                 F.col("senior_citizen").alias("value")))).alias("d"), N, C)
    agg = stacked.groupBy("d.dimension", "d.value").agg(F.sum(N).alias(N), F.sum(C).alias(C))
    return agg.select("dimension", "value", F.col(N).alias("customers"), F.col(C).alias("churned"),
                      rate(2).alias("churn_rate_pct"))


def churn_cube(star: Star) -> DataFrame:
    agg = keyed_totals(star, "inner").cube("contract", "tenure_bucket", "payment_method").agg(
        F.sum(N).alias(N), F.sum(C).alias(C))
    return agg.select("contract", "tenure_bucket", "payment_method", F.col(N).alias("customers"),
                      F.col(C).alias("churned"), rate(2).alias("churn_rate_pct"))


# Segment drill-down ---------------------------------------------------------

def _segment_kpis(facts: DataFrame) -> DataFrame:
    return summarize(facts).select(F.col(N).alias("total"), F.col(C).alias("churned"),
                                   rate(1).alias("churn_pct"), lost(0).alias("monthly_lost"))


def segment_kpis(star: Star, seg: str | None = DEFAULT_SEGMENT) -> DataFrame:
    return _segment_kpis(segment(contract_facts(star), seg))


def segment_rates(star: Star) -> DataFrame:
    """Per-contract n, c, L plus the overall figures, from one aggregation.

    A rollup over facts left-joined to the contract dimension gives the
    per-contract groups and the grand total (all facts, null keys included)
    in the same pass; the total is then attached to each contract row.
    """
    marked = contract_facts(star, "left").withColumn(
        "_joined", F.col("contract_key").isNotNull())
    agg = marked.rollup("_joined", "contract").agg(
        F.count(F.lit(1)).alias(N), F.sum("churn_flag").cast("long").alias(C),
        F.sum("revenue_lost").alias(L), F.grouping_id().alias("_g"))
    everything = Window.partitionBy()
    overall_n = F.max(F.when(F.col("_g") == 3, F.col(N))).over(everything)
    overall_c = F.max(F.when(F.col("_g") == 3, F.col(C))).over(everything)
    return (agg.withColumn("overall_n", overall_n).withColumn("overall_c", overall_c)
            .where((F.col("_g") == 0) & F.col("_joined") & F.col("contract").isNotNull())
            .drop("_g", "_joined"))


def overall_and_segment(star: Star, seg: str | None) -> DataFrame:
    """One row: n, c, L over all facts and sn, sc, sL over one contract segment.

    Both come from a single pass over the facts left-joined to the contract
    dimension, using conditional sums for the segment.
    """
    in_seg = F.col("contract") == F.lit(seg).cast("string")
    return contract_facts(star, "left").agg(
        F.count(F.lit(1)).alias(N), F.sum("churn_flag").cast("long").alias(C),
        F.sum("revenue_lost").alias(L),
        F.count_if(F.coalesce(in_seg, F.lit(False))).alias("sn"),
        F.sum(F.when(in_seg, F.col("churn_flag"))).cast("long").alias("sc"),
        F.sum(F.when(in_seg, F.col("revenue_lost"))).alias("sL"))


def segment_vs_overall(star: Star, seg: str | None = DEFAULT_SEGMENT) -> DataFrame:
    both = overall_and_segment(star, seg)
    seg_pct, overall_pct = rate(1, "sc", "sn"), rate(1)
    return both.select(seg_pct.alias("segment_pct"), overall_pct.alias("overall_pct"),
                       delta_points(seg_pct, overall_pct).alias("delta_pp"))


def segment_report_all(star: Star) -> DataFrame:
    rows = segment_rates(star)
    churn_pct = rate(1)
    overall_pct = rate(1, "overall_c", "overall_n")
    return rows.select("contract", F.col(N).alias("total"), F.col(C).alias("churned"),
                       churn_pct.alias("churn_pct"), lost(0).alias("monthly_lost"),
                       delta_points(churn_pct, overall_pct).alias("delta_pp"))


def segment_drilldown_batch(star: Star, requests: DataFrame) -> DataFrame:
    """KPIs and rate difference for every requested contract segment."""
    rows = segment_report_all(star)
    seg_rows = star.small_dimension("dim_contract").rows
    answered = join_small(requests.select("request_id", "contract"), rows.withColumnRenamed(
        "contract", "_seg"), F.col("contract") == F.col("_seg"), "left", seg_rows)
    return answered.select(
        "request_id", "contract", F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        "churned", "churn_pct", "monthly_lost", "delta_pp")


def segment_by_tenure(star: Star, seg: str | None = DEFAULT_SEGMENT) -> DataFrame:
    rows = summarize(segment(contract_facts(star), seg), ["tenure_bucket"]).select(
        "tenure_bucket", F.col(N).alias("customers"), F.col(C).alias("churned"),
        rate(1).alias("churn_pct"))
    return with_lifecycle_position(rows, "tenure_bucket").orderBy("position")


def segment_by_payment(star: Star, seg: str | None = DEFAULT_SEGMENT) -> DataFrame:
    rows = summarize(segment(contract_payment_facts(star), seg), ["payment_method"]).select(
        "payment_method", F.col(N).alias("customers"), F.col(C).alias("churned"),
        rate(1).alias("churn_pct"))
    return rows.orderBy(F.col("churn_pct").desc_nulls_last(), F.col("payment_method").asc_nulls_last())


def segment_values(star: Star) -> DataFrame:
    values = star.dim_contract.select("contract").distinct()
    w = Window.orderBy(F.col("contract").asc_nulls_last())
    return values.withColumn("position", F.row_number().over(w).cast("int"))


def segment_filter(star: Star, seg: str | None = DEFAULT_SEGMENT) -> DataFrame:
    return star_join(star).transform(lambda df: segment(df, seg))


def kpi_labels(star: Star, seg: str | None = DEFAULT_SEGMENT) -> DataFrame:
    both = overall_and_segment(star, seg)
    delta = delta_points(rate(1, "sc", "sn"), rate(1))
    return both.select(
        count_label(F.col(N)).alias("total_label"),
        count_label(F.col(C)).alias("churned_label"),
        percent_label(rate(1)).alias("churn_rate_label"),
        money_label(lost(0)).alias("monthly_lost_label"),
        money_label(lost(0, 12)).alias("annual_lost_label"),
        delta_label(delta).alias("delta_label"))


# Star joins -----------------------------------------------------------------

def star_join(star: Star) -> DataFrame:
    return contract_facts(star, keyed=True).select(
        "customer_id", "customer_key", "contract_key", "payment_key", "churn_flag",
        "monthly_charges", "revenue_lost", "contract", "tenure_bucket")


def star_join_multi(star: Star) -> DataFrame:
    return contract_payment_facts(star).select(
        "customer_id", "churn_flag", "monthly_charges", "revenue_lost", "contract",
        "tenure_bucket", "payment_method", "paperless_billing")


# Reports on the gold layer --------------------------------------------------

def churn_distribution(gold: DataFrame) -> DataFrame:
    return gold.groupBy("churn").agg(F.count(F.lit(1)).alias("customers"))


def tenure_curve(gold: DataFrame) -> DataFrame:
    return summarize(gold, ["tenure"]).select(
        "tenure", F.col(N).alias("customers"), F.col(C).alias("churned"),
        rate(2).alias("churn_rate_pct"))


CATEGORICAL_ATTRIBUTES = [
    "gender", "senior_citizen", "partner", "dependents", "phone_service", "multiple_lines",
    "internet_service", "online_security", "online_backup", "device_protection",
    "tech_support", "streaming_tv", "streaming_movies", "contract", "paperless_billing",
    "payment_method", "tenure_bucket",
]


def churn_by_attribute(gold: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Rate per value of every categorical attribute, in one pass over gold."""
    attrs = attributes or CATEGORICAL_ATTRIBUTES
    long = gold.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
        for a in attrs])).alias("a"), "churn_flag")
    agg = long.groupBy("a.attribute", "a.value").agg(
        F.count(F.lit(1)).alias(N), F.sum("churn_flag").cast("long").alias(C))
    return agg.select("attribute", "value", F.col(N).alias("customers"), F.col(C).alias("churned"),
                      rate(2).alias("churn_rate_pct"))


def preview_rows(gold: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` gold rows by customer_id, then the other preview columns."""
    cols = ["customer_id", "tenure", "tenure_bucket", "churn", "churn_flag", "revenue_lost"]
    order = [F.col(c).asc_nulls_last() for c in cols]
    top = gold.select(*cols).orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
