"""How corpus filters interact: what each removes, whatever order they are applied in.

Documents are first counted by the set of filters they fail. For each part of the
corpus these few counts become a decision diagram: one level for each filter, each
node with the documents that reach it. Along the path on which all filters are
passed, the failing branches hold what each step removes. Swapping two neighbouring
levels gives the diagram of another order, so all orders follow from one diagram.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

MOST_FILTERS = 7  # 5040 orders
COUNTS = ["documents", "good", "toxic"]


class Diagram:
    """Decision diagram over failure masks; bit ``i`` of a mask is the ``i``-th filter.

    Nodes are numbers; equal ones are stored once. ``weight`` has a node's counts,
    ``branches`` its successors for passing and failing its level's filter.
    """

    def __init__(self, counts: Mapping[int, tuple[int, ...]], filters: int):
        self.weight: list[tuple[int, ...]] = []
        self.branches: list[tuple[int, int] | None] = []
        self.known: dict[tuple, int] = {}
        nothing = (0,) * len(COUNTS)
        level = [self.node(None, counts.get(mask, nothing)) for mask in range(1 << filters)]
        while len(level) > 1:  # join the masks that differ in their highest filter only
            half = len(level) // 2
            level = [self.node((level[i], level[i + half])) for i in range(half)]
        self.root = level[0]
        self.order = list(range(filters))

    def node(self, branches: tuple[int, int] | None, weight: tuple[int, ...] = ()) -> int:
        key = branches or ("end", weight)
        if key not in self.known:
            if branches:
                weight = tuple(map(sum, zip(*(self.weight[b] for b in branches))))
            self.known[key] = len(self.weight)
            self.weight.append(weight)
            self.branches.append(branches)
        return self.known[key]

    def swap(self, level: int) -> None:
        """Exchange the filters at ``level`` and the next one."""
        done: dict[int, int] = {}

        def swapped(node: int, depth: int) -> int:
            if node not in done:
                passed, failed = self.branches[node]
                if depth:
                    done[node] = self.node((swapped(passed, depth - 1), swapped(failed, depth - 1)))
                else:
                    (pp, pf), (fp, ff) = self.branches[passed], self.branches[failed]
                    done[node] = self.node((self.node((pp, fp)), self.node((pf, ff))))
            return done[node]

        self.root = swapped(self.root, level)
        self.order[level:level + 2] = reversed(self.order[level:level + 2])

    def steps(self) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """Counts kept and removed at each step of this order."""
        node = self.root
        while self.branches[node]:
            node, failed = self.branches[node]
            yield self.weight[node], self.weight[failed]


def neighbour_swaps(items: int) -> Iterator[int]:
    """Places at which to swap neighbours, one after another, to pass through all orders."""
    if items < 2:
        return
    inner, down = neighbour_swaps(items - 1), True
    while True:
        yield from range(items - 2, -1, -1) if down else range(items - 1)
        place = next(inner, None)
        if place is None:
            return
        yield place + down
        down = not down


def all_steps(diagram: Diagram, names: list[str]) -> pd.DataFrame:
    """Every step of every order, with the counts described at ``audit_filters``."""
    rows = []
    for place in [None, *neighbour_swaps(len(names))]:
        if place is not None:
            diagram.swap(place)
        letters = [names[i] for i in diagram.order]
        for step, (kept, removed) in enumerate(diagram.steps(), 1):
            rows.append(("".join(letters), step, letters[step - 1], kept[0], *removed))
    steps = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed",
                                        "good_lost", "toxic_lost"])
    by_filter = steps.groupby("filter")["removed"]
    # The first filter removes all that fail it, the last one those that fail nothing else.
    steps["redundant"] = by_filter.transform("max") - steps["removed"]
    steps["unique_fails"] = by_filter.transform("min")
    steps["shapley"] = by_filter.transform("sum")
    return steps


def failure_counts(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column],
                   part: str = "source") -> DataFrame:
    """``part, mask, documents, good, toxic``: documents by the set of filters they fail.

    Bit ``i`` of ``mask`` is the ``i``-th of ``filters``; the bit after them is set if a
    smaller ``doc_id`` has the same text. A text that a large share of all rows
    repeats is counted in each task before its counts meet.
    """
    bit = 1 << len(filters)
    mask = F.lit(0)
    for i, failed in enumerate(filters.values()):
        mask = mask + F.when(failed, 1 << i).otherwise(0)
    named = F.when(F.col("doc_id").isNull(), F.col("same")).otherwise(F.lit(b""))
    rows = (docs.withColumn("text", F.coalesce("text", F.lit("")))
            .select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                    mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("same"))
            .withColumn("unnamed", named))  # spreads rows without an id, which have no label
    marks = (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                  F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
             .withColumn("unnamed", F.lit(b"")))
    group = ["same", "part", "mask", "good", "toxic"]
    rows = rows.join(marks, ["doc_id", "unnamed"], "left").fillna(0, ["good", "toxic"])
    copies = (rows.groupBy(*group, "doc_id").agg(F.count("*").alias("n"))
              .groupBy(*group).agg(F.sum("n").alias("n"), F.min("doc_id").alias("first"),
                                   F.min_by("n", "doc_id").alias("n_first")))
    least = copies.groupBy("same").agg(F.min("first").alias("least"))
    original = (F.when(F.col("least").isNull(), F.col("n"))
                .when(F.col("first") == F.col("least"), F.col("n_first")).otherwise(0))
    both = F.array(F.struct(F.col("mask").alias("mask"), original.alias("n")),
                   F.struct((F.col("mask") + bit).alias("mask"), (F.col("n") - original).alias("n")))
    return (copies.join(least, "same").select("part", "good", "toxic", F.inline(both))
            .groupBy("part", "mask")
            .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
                 F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column],
                  repeats: str, part: str = "source") -> DataFrame:
    """What each filter removes from each part of ``docs``, at each step of every order.

    ``filters`` maps one-letter names to conditions under which a row of ``docs``
    fails; ``repeats`` names one more, which a text fails that a smaller ``doc_id``
    has too. ``part`` is the column that divides the corpus.

    One row for each part, order and step: documents ``kept`` after the step and
    ``removed`` by it; ``redundant``, those that fail its filter but went before;
    ``unique_fails``, those that fail no other filter; ``good_lost`` and
    ``toxic_lost``, removed ones with that label; ``shapley``, what the filter
    removes summed over all orders.

    Null texts count as empty, null parts as the empty one. Every repeated row
    counts; rows of one id don't repeat each other. A null id is larger than any
    other. An empty table gives no rows.
    """
    names = [*filters, repeats]
    if len(names) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters: all their orders are returned")

    def report(counts: pd.DataFrame) -> pd.DataFrame:
        found = {row.mask: tuple(int(getattr(row, c)) for c in COUNTS) for row in counts.itertuples()}
        steps = all_steps(Diagram(found, len(names)), names)
        return steps.assign(part=counts["part"].iloc[0])[columns]

    numbers = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    columns = ["part", "filter_order", "step", *numbers]
    return (failure_counts(docs, labels, filters, part).groupBy("part")
            .applyInPandas(report, "part string, filter_order string, step int, "
                           + ", ".join(f"{name} long" for name in numbers)))
