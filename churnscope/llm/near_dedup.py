"""Near-duplicate groups of documents by SimHash and the generalised pigeonhole principle.

To find fingerprints within a few bits of each other, the 64 bits are cut into
parts, correlated bits together, and each part gets its own number of bits that
may differ. If these numbers add up to ``distance - parts + 1``, two fingerprints
within ``distance`` agree that closely in some part. Dynamic programming picks
the numbers, and the cheapest cut, from the candidates expected of all data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from churnscope.session import run_dir

BITS = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of word shingles as an unsigned integer.

    A-Z count as lower case; words part at ASCII white space. A bit is 1 if more
    than half of the shingles' hashes have it. A text of fewer words is one
    shingle; one without words is 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    parts = [found[i:] for i in range(words)] if len(found) >= words else [[w] for w in found]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, zip(*parts))),
                         np.uint64)
    votes = np.zeros(BITS, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        part = hashes[begin:begin + (1 << 16)].view(np.uint8)
        votes += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text: Column, words: int = 3) -> Column:
    """``fingerprint`` of a text column, as the signed long with the same bits."""
    @F.pandas_udf(LongType())
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64)
                            .view(np.int64))
    return hashed(text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Rows of ``fp``, and for each two bits the share of rows that set both."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for begin in range(0, len(values), 1 << 14):
                bits = np.unpackbits(values[begin:begin + (1 << 14)].view(np.uint8),
                                     bitorder="little").reshape(-1, BITS).astype(np.float32)
                total += bits.T @ bits
        yield pa.record_batch([np.arange(BITS * BITS), total.ravel().astype(np.int64)],
                              names=["pair", "n"])

    rows = prints.count()
    both = (prints.select("fp").mapInArrow(count, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    shares = np.zeros(BITS * BITS)
    shares[both["pair"]] = both["n"] / max(rows, 1)
    return rows, shares.reshape(BITS, BITS)


def cut_bits(both: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of about equal size, each filled with its most correlated ones."""
    p = np.diag(both)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    alike = np.abs(both - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), parts)):
        group = [min(left, key=lambda b: (-spread[b], b))]
        while len(group) < size:
            group.append(max(left - {*group}, key=lambda b: (alike[b, group].sum(), -b)))
        left -= {*group}
        groups.append(sorted(group))
    return groups


def plan_parts(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint, each with the bits that may differ in it, at the least cost.

    The cost is the probes made and the pairs expected to meet in a part. Parts
    that need not be looked at are left out.
    """
    differ = 2 * np.diag(both) * (1 - np.diag(both))  # chance that two rows differ in a bit
    plans = []
    for parts in range(1, distance + 3):
        # Cheapest choice so far, by the sum of the numbers; -1 leaves a part out.
        best: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in cut_bits(both, parts):
            chance = np.array([1.0])  # of differing in 0, 1, ... bits of the group
            for d in differ[group]:
                chance = np.convolve(chance, [1 - d, d])
            following: dict[int, tuple[float, list]] = {}
            for total, (cost, chosen) in best.items():
                for t in range(-1, distance + 1):
                    probes = sum(comb(len(group), k) for k in range(t + 1))
                    more = rows * probes + rows * rows / 2 * chance[:t + 1].sum()
                    option = (cost + more, [*chosen, (group, t)] if t >= 0 else chosen)
                    if total + t not in following or option[0] < following[total + t][0]:
                        following[total + t] = option
            best = following
        if distance - parts + 1 in best:
            plans.append(best[distance - parts + 1])
    return min(plans, key=lambda plan: plan[0])[1]


def signed(bits: Iterable[int]) -> int:
    """The signed long with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def flips(bits: list[int], most: int) -> Column:
    """Array of all masks that set up to ``most`` of ``bits``."""
    return F.lit([signed(c) for k in range(most + 1) for c in combinations(bits, k)])


def links(prints: DataFrame, distance: int = 2, crowd: int = 200) -> DataFrame:
    """``a, b``: enough pairs of ``fp`` within ``distance`` bits to connect all that are.

    ``prints`` has distinct ``fp``; ``distance`` is even. A bucket of up to
    ``crowd`` fingerprints gives all its verified pairs. The members of a larger
    one are instead linked through the values halfway between them, which takes
    work in proportion to their number.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    parts = plan_parts(*bit_statistics(prints), distance)
    place = [(n, F.col("fp").bitwiseAND(F.lit(signed(bits)))) for n, (bits, _) in enumerate(parts)]
    index = prints.select("fp", F.explode(F.array(*(
        F.struct(F.lit(n).alias("part"), value.alias("value")) for n, value in place))).alias("at"))

    def near(n: int, value: Column) -> Column:
        return F.transform(flips(*parts[n]), lambda flip: F.struct(
            F.lit(n).alias("part"), value.bitwiseXOR(flip).alias("value")))

    probes = prints.select("fp", F.explode(F.concat(*(near(*x) for x in place))).alias("at"))
    crowded = index.groupBy("at").count().where(F.col("count") > crowd).select("at")
    pairs = (probes.join(crowded, "at", "left_anti").withColumnRenamed("fp", "a")
             .join(index.withColumnRenamed("fp", "b"), "at")
             .where((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b").distinct())
    halfway = (probes.join(crowded, "at", "left_semi").select("fp").distinct()
               .select("fp", F.explode(F.transform(flips(list(range(BITS)), distance // 2),
                                                   lambda flip: F.col("fp").bitwiseXOR(flip)))
                       .alias("point")))
    hubs = halfway.groupBy("point").agg(F.min("fp").alias("hub"), F.max("fp").alias("top"))
    through = (halfway.join(hubs.where("hub < top"), "point").where("hub < fp")
               .select(F.col("hub").alias("a"), F.col("fp").alias("b")).distinct())
    return pairs.union(through)


def components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node connected to each node of ``edges`` (``a, b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest it knows. Each round's
    links are stored in the shared folder.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        """Links from each node's larger (or smaller) neighbours to its smallest one."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        joined = pairs.join(least, "a")
        if larger:
            joined = joined.where("b > a")
            return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        return (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                .union(least.withColumnRenamed("least", "b"))
                .where("a > b").distinct())

    def sign(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "0")
    before, after, turn = None, sign(pairs), 0
    while before != after:
        turn += 1
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pairs = stored(star(star(both, larger=True), larger=False), str(turn))
        before, after = after, sign(pairs)
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def near_groups(prints: DataFrame, distance: int = 2) -> DataFrame:
    """``fp, grp``: a group for each distinct ``fp``, equal where a chain of links connects them."""
    distinct = prints.select("fp").distinct()
    found = components(links(distinct, distance)).withColumnRenamed("node", "fp")
    return distinct.join(found, "fp", "left").select("fp", F.coalesce("component", "fp").alias("grp"))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``. ``component_id`` is the smallest id
    that links of up to ``distance`` differing bits reach, itself included; null
    ids are passed over unless a group has no other. Texts without words have
    fingerprint 0 and link like any other.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "fingerprints")
    docs.select("doc_id", simhash(F.col("text"), words).alias("fp")).write.parquet(folder)
    prints = spark.read.parquet(folder)
    least = prints.groupBy("fp").agg(F.min("doc_id").alias("doc_id"))
    groups = least.join(near_groups(least, distance), "fp")
    named = groups.join(groups.groupBy("grp").agg(F.min("doc_id").alias("component_id")), "grp")
    return prints.join(named.select("fp", "component_id"), "fp")


def drop_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: its smallest ``doc_id``.

    Of rows with that same id, one stays. All columns are kept, whatever their
    names. Documents are stored once with their fingerprints, so that every
    later step, also a repeated one, sees the same rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "fingerprinted")
    (docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                 simhash(F.col("text"), words).alias("fp")).write.parquet(folder))
    stored = spark.read.parquet(folder)
    first = stored.groupBy("fp").agg(F.min(F.struct(
        F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"),
        "row")).alias("first"))
    kept = (first.join(near_groups(first, distance), "fp")
            .groupBy("grp").agg(F.min("first")["row"].alias("row")))
    return stored.join(kept.select("row"), "row", "left_semi").select("doc.*")
