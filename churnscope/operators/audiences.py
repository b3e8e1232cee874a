"""An index of which customers meet which conditions, for sizing audiences.

A condition is an attribute with one of its values. Customers are numbered, and the
index holds a bitmap of their numbers for each condition, in ranges of 32768. Any
combination of conditions is counted from these bitmaps, without the customers' rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.joins import skew_join
from churnscope.operators.numbering import dense_number
from churnscope.plans.reports import CATEGORICAL_ATTRIBUTES


def audience_index(gold: DataFrame, attributes: Sequence[str] = CATEGORICAL_ATTRIBUTES) -> DataFrame:
    """``attribute, value, range, customers``: bitmaps of the customers that meet each condition.

    A customer meets a condition if one of their rows does. Null is no value.

    All bitmaps of a range are built side by side from whole rows, so a task sorts each
    row once, not once for every attribute. Customers are numbered in the order in which
    the join deals them out, so a range's bitmaps come from one or two of its tasks.
    """
    rows = gold.select("customer_id", *(F.col(a).cast("string").alias(a) for a in attributes))
    labels = F.explode(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes)))
    used = rows.select(labels.alias("c")).select("c.*").where("value is not null").distinct()
    # One row a label. Without any, a condition that nobody meets stands for them.
    conditions = sorted(map(tuple, used.collect())) or [(attributes[0], "")]
    tasks = int(gold.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbers = dense_number(rows.select("customer_id").distinct(),
                           [F.pmod(F.hash("customer_id"), F.lit(tasks)), F.col("customer_id")], "number").df
    position = F.bitmap_bit_position("number")
    ranges = (skew_join(rows, numbers, "customer_id")
              .groupBy(F.bitmap_bucket_number("number").alias("range"))
              .agg(*(F.bitmap_construct_agg(F.when(F.col(a) == v, position)).alias(f"met_{i}")
                     for i, (a, v) in enumerate(conditions))))
    bitmaps = F.explode(F.array(*(F.struct(F.lit(a).alias("attribute"), F.lit(v).alias("value"), "range",
                                           F.col(f"met_{i}").alias("customers"))
                                  for i, (a, v) in enumerate(conditions))))
    return ranges.select(bitmaps.alias("b")).select("b.*").where(F.bitmap_count("customers") > 0)


def audience_size(index: DataFrame, every: Sequence[Sequence[tuple[str, str]]]) -> int:
    """Customers that meet at least one condition of each list in ``every``."""
    wanted = [(i, *condition) for i, any_of in enumerate(every) for condition in any_of]
    if not wanted:
        raise ValueError("no condition given")
    lists = F.filter(F.array(*(F.when((F.col("attribute") == a) & (F.col("value") == v), i)
                               for i, a, v in wanted)), lambda i: i.isNotNull())
    met = (index.select("range", "customers", F.explode(F.array_distinct(lists)).alias("list"))
           .groupBy("range", "list").agg(F.bitmap_or_agg("customers").alias("customers"))
           .groupBy("range").agg(F.bitmap_and_agg("customers").alias("customers"), F.count("*").alias("lists"))
           .where(F.col("lists") == len(every)))
    return met.agg(F.coalesce(F.sum(F.bitmap_count("customers")), F.lit(0))).first()[0]


def audience_overlap(index: DataFrame) -> DataFrame:
    """For each two conditions, the customers that meet both and those that meet either.

    Each range of customers is counted by itself: its bitmaps, one a condition, become a
    matrix whose product with itself holds all common counts.
    """
    def count(rows: pa.Table) -> pa.Table:
        bits = np.unpackbits(np.frombuffer(b"".join(rows["customers"].to_pylist()), np.uint8)
                             .reshape(rows.num_rows, -1), axis=1).astype(np.float32)
        both = (bits @ bits.T).astype(np.int64)
        one, two = (x.ravel() for x in np.indices(both.shape))
        names = {"attribute_a": one, "value_a": one, "attribute_b": two, "value_b": two}
        return pa.table({**{c: rows[c.split("_")[0]].take(pa.array(i)) for c, i in names.items()},
                         "n": both.ravel()})

    pair = ["attribute_a", "value_a", "attribute_b", "value_b"]
    common = (index.groupBy("range")
              .applyInArrow(count, ", ".join(f"{c} string" for c in pair) + ", n long")
              .groupBy(*pair).agg(F.sum("n").alias("n")))
    sizes = index.groupBy("attribute", "value").agg(F.sum(F.bitmap_count("customers")).alias("n"))
    side = [sizes.select(F.col("attribute").alias(f"attribute_{x}"), F.col("value").alias(f"value_{x}"),
                         F.col("n").alias(f"n_{x}")) for x in "ab"]
    # Every two conditions, also those that no range holds together; conditions are few.
    ordered = F.struct("attribute_a", "value_a") < F.struct("attribute_b", "value_b")
    return (side[0].join(side[1], ordered).join(common, pair, "left").fillna(0, ["n"])
            .select(*pair, F.col("n").alias("customers_both"),
                    (F.col("n_a") + F.col("n_b") - F.col("n")).alias("customers_either")))
