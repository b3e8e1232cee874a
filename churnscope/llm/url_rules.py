"""Filtering URLs by explicit rules and by association rules mined from them.

URLs that an explicit rule decides are the labelled ones. FP-growth mines which
combinations of host labels and path segments go with their verdicts; rules of
enough support and confidence then decide the other URLs. Each mined rule is
listed in an index under its rarest token, and verified on the URLs that have it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window, functions as F

from churnscope.llm.words import lower_ascii
from churnscope.session import run_dir


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty if null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0,
                  F.substring(url, F.instr(url, "://") + 3, F.char_length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.char_length(host) + 1, F.char_length(rest)),
                            r"^[^?#]*", 0)
    return lower_ascii(host), path


def explicit_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (like ``example.com/en/``) that fits, else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start),
                      rule).otherwise(fits)
    return fits


def mine_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """``tokens, rare, blocks, certainty`` of association rules from ``tokens`` to ``verdict``.

    A rule is left out if one with fewer of its tokens is as certain. So is one from
    host labels alone if all URLs it was learned from share a path segment: the
    verdict may be due to that segment and tells nothing of the host's other pages.
    """
    spark = labelled.sparkSession
    schema = "tokens array<string>, rare string, blocks boolean, certainty double"
    if labelled.isEmpty():
        return spark.createDataFrame([], schema)
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    single = (model.freqItemsets.where(F.size("items") == 1)
              .select(F.col("items")[0].alias("token"), "freq"))
    told = F.col("consequent")[0]
    one_segment = (F.forall("antecedent", lambda t: t.startswith("."))
                   & told.startswith("/") & (F.col("confidence") == 1))
    found = (model.associationRules.where(~F.exists("antecedent", lambda t: t.startswith("=")))
             .where(told.startswith("=") | one_segment)
             .select(F.array_sort("antecedent").alias("tokens"), told.alias("told"),
                     F.col("confidence").alias("certainty"))
             .withColumn("narrow", F.max(F.col("told").startswith("/")).over(Window.partitionBy("tokens")))
             .where(F.col("told").startswith("=") & ~F.col("narrow"))
             .select("tokens", (F.col("told") == "=block").alias("blocks"), "certainty"))
    folder = run_dir(spark, "url-rules")
    (found.select("*", F.explode("tokens").alias("token")).join(single, "token")
     .groupBy("tokens", "blocks", "certainty").agg(F.min_by("token", F.struct("freq", "token")).alias("rare"))
     .write.parquet(folder))
    rules = spark.read.parquet(folder)
    shorter = rules.select(F.col("tokens").alias("fewer"), F.col("blocks").alias("same"),
                           F.col("certainty").alias("known"), F.explode("tokens").alias("token"))
    covered = (rules.select("*", F.explode("tokens").alias("token")).join(shorter, "token")
               .where((F.size("fewer") < F.size("tokens")) & (F.col("same") == F.col("blocks"))
                      & (F.col("known") >= F.col("certainty"))
                      & (F.size(F.array_except("fewer", "tokens")) == 0))
               .select("tokens", "blocks").distinct())
    return rules.join(covered, ["tokens", "blocks"], "left_anti").select("tokens", "rare", "blocks", "certainty")


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], support: float = 0.005,
               confidence: float = 0.9) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``. ``rule`` is the explicit rule that
    decides, else null. Other URLs follow the most certain mined rule that fits;
    if equally certain ones disagree, or without any, they are allowed. ``support`` and ``confidence`` are least shares of labelled URLs.
    """
    host, path = url_parts(F.col("url"))
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("rule", explicit_rule(F.col("host"), F.col("path"), [*allow, *block]))
            .withColumn("verdict", F.when(F.col("rule").isin(block), "block")
                        .when(F.col("rule").isNotNull(), "allow"))
            .withColumn("tokens", F.array_distinct(F.concat(
                F.transform(F.array_remove(F.split("host", r"\."), ""), lambda t: F.concat(F.lit("."), t)),
                F.transform(F.array_remove(F.split("path", "/"), ""), lambda t: F.concat(F.lit("/"), t))))))
    rules = mine_rules(urls.where("verdict is not null").select("tokens", "verdict"),
                       support, confidence).withColumnRenamed("tokens", "needed")
    if rules.count() <= 100_000:
        rules = F.broadcast(rules)
    open_tokens = F.when(F.col("verdict").isNull(), F.col("tokens"))
    looked_up = (urls.withColumn("row", F.monotonically_increasing_id())
                 .select("*", F.explode_outer(open_tokens).alias("token")))
    matched = looked_up.join(rules, (F.col("token") == F.col("rare")) & (
        F.size(F.array_except("needed", "tokens")) == 0), "left")
    best = F.max(F.when(F.col("rare").isNotNull(), F.struct("certainty", (~F.col("blocks")).alias("allows"))))
    return (matched.groupBy("row", "page_id", "host", "path", "rule", "verdict")
            .agg((~best["allows"]).alias("blocks"))
            .select("page_id", "host", "path", "rule", F.coalesce(
                "verdict", F.when(F.col("blocks"), "block").otherwise("allow")).alias("verdict")))
