"""Customer groups with unusual churn, searched over combinations of attribute values.

A group can hold no more rows than any group that fewer of its conditions
form. So only conditions, pairs and triples are counted whose shorter groups
are large enough. With a least share of 1 percent, an attribute has at most 100
such values and three attributes at most 100 such triples, however many rows
there are.
"""

from __future__ import annotations

from itertools import groupby
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.measures import C, N, rate
from churnscope.session import run_dir

WIDE = "decimal(38,0)"


def condition_numbers(conditions: list[tuple[str, str]]) -> Column:
    """The numbers, ascending, of the ``(attribute, value)`` conditions that a row meets."""
    numbered = sorted((a, n, v) for n, (a, v) in enumerate(conditions))
    held = []
    for attribute, group in groupby(numbered, key=lambda c: c[0]):
        number = F.lit(None).cast("int")
        for _, n, value in group:
            number = F.when(F.col(attribute).cast("string") == value, n).otherwise(number)
        held.append(number)
    return F.array_sort(F.array_compact(F.array(*held)))


def large_groups(gold: DataFrame, attributes: list[str], depth: int, share: float) -> DataFrame:
    """``met, conditions, n, c`` of every group of up to ``depth`` conditions with ``share`` of the rows.

    ``met`` holds the conditions' numbers and is empty for the group of all rows.
    """
    spark, folder = gold.sparkSession, run_dir(gold.sparkSession, "hotspots")
    # Rows alike in all attributes are counted once, and their count is carried along.
    (gold.groupBy(*(F.col(a).cast("string").alias(a) for a in attributes))
     .agg(F.count(F.lit(1)).alias(N), F.sum("churn_flag").cast("long").alias(C))
     .write.parquet(f"{folder}/alike"))
    alike = spark.read.parquet(f"{folder}/alike")
    counts = F.coalesce(F.sum(N), F.lit(0)).alias(N), F.coalesce(F.sum(C), F.lit(0)).alias(C)
    everything = alike.agg(*counts)
    least = ceil(round(share * 10**6) * everything.first()[N] / 10**6)
    single = (alike.select(N, C, F.explode(F.array(*(
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes))).alias("a"))
        .where("a.value is not null").groupBy("a.attribute", "a.value").agg(*counts)
        .where(F.col(N) >= least))
    found = [(r["attribute"], r["value"]) for r in single.select("attribute", "value").collect()]
    found.sort(key="=".join)
    names = F.array(*(F.lit(f"{a}={v}") for a, v in found)).cast("array<string>")
    rows = alike.select(N, C, condition_numbers(found).alias("all")) if found else None
    none = F.array().cast("array<int>")
    levels = everything.select(none.alias("met"), N, C)
    grown = rows.withColumn("met", none) if found else None
    for size in range(1, depth + 1 if found else 1):
        last = F.coalesce(F.try_element_at("met", F.lit(-1)), F.lit(-1))
        grown = (grown.select("all", N, C, "met", F.explode(F.filter("all", lambda n: n > last)).alias("next"))
                 .select("all", N, C, F.array_append("met", F.col("next")).alias("met")))
        path = f"{folder}/{size}"
        grown.groupBy("met").agg(*counts).where(F.col(N) >= least).write.parquet(path)
        large = spark.read.parquet(path)
        levels = levels.union(large)
        grown = grown.join(F.broadcast(large.select("met")), "met", "left_semi")
    return levels.select("met", F.transform("met", lambda n: names[n]).alias("conditions"), N, C)


def churn_hotspots(gold: DataFrame, attributes: list[str], depth: int = 3, share: float = 0.01,
                   excess: float = 1.1) -> DataFrame:
    """The groups whose churn rate stands out, worst first.

    A group is listed if it holds ``share`` of all rows and its rate is at least
    ``excess`` (exact to a thousandth) times that of all rows and of every group
    that fewer of its conditions form. Rates are compared as fractions.
    """
    path = run_dir(gold.sparkSession, "hotspots")
    large_groups(gold, attributes, depth, share).write.parquet(path)
    groups = gold.sparkSession.read.parquet(path)
    # Leaving out one condition or more: the subsets of a group are the bit patterns below the full one.
    patterns = F.sequence(F.lit(0), F.call_function("shiftleft", F.lit(1), F.size("met")) - 2)
    shorter = groups.where((F.size("met") > 0) & (F.col(C) > 0)).select("*", F.explode(F.transform(
        patterns, lambda bits: F.filter("met", lambda _, i: F.call_function(
            "shiftright", bits, i).bitwiseAND(F.lit(1)) == 1))).alias("fewer"))
    known = groups.select(F.col("met").alias("fewer"), F.col(N).alias("fewer_n"), F.col(C).alias("fewer_c"))
    stands_out = (1000 * F.col(C).cast(WIDE) * F.col("fewer_n")
                  >= round(1000 * excess) * F.col("fewer_c").cast(WIDE) * F.col(N))
    listed = (shorter.join(known, "fewer").groupBy("met", "conditions", N, C)
              .agg(F.every(stands_out).alias("stands_out")).where("stands_out"))
    # 25 decimal places tell any two rates apart that come from fewer than 10^12 rows.
    exact = F.col(C).cast("decimal(24,12)") / F.col(N).cast("decimal(12,0)")
    order = Window.orderBy(exact.desc(), F.desc(N), "conditions")
    return listed.select(F.row_number().over(order).alias("position"), "conditions",
                         F.col(N).alias("customers"), F.col(C).alias("churned"),
                         rate(2).alias("churn_rate_pct"))
