"""SimHash fingerprints of documents, and search for similar ones.

The terms of a text are its pairs of adjacent words. Every occurrence of a term
votes on 64 bits, up or down as the term's hash has the bit, so a term weighs as
much as it is frequent. The fingerprint holds the bits that won.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Four 16-bit counters share a long: adding up (hash >> j) & LANES counts bits j, j + 16, j + 32
# and j + 48 at once. A part of at most 32767 terms cannot overflow a counter.
LANES, PART = 0x0001000100010001, 32767


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column) -> Column:
    """The 64-bit fingerprint of a text as a long; null counts as empty."""
    zero = F.lit(0).cast("long")

    def votes(terms: Column) -> Column:
        """For each of 16 bits and each part of the terms, the four counters."""
        parts = F.transform(F.sequence(F.lit(0), (F.size(terms) / PART).cast("int")),
                            lambda n: F.slice(terms, n * PART + 1, PART))

        def counters(parts: Column, j: int) -> Column:
            return F.transform(parts, lambda part: F.aggregate(
                part, zero, lambda n, term: n + F.shiftrightunsigned(term, j).bitwiseAND(F.lit(LANES))))
        return let(parts, lambda parts: F.array(*(counters(parts, j) for j in range(16))))

    def bits(terms: Column, counted: Column) -> Column:
        def won(bit: Column) -> Column:
            lane = (F.floor(bit / 16) * 16).cast("int")
            n = F.aggregate(counted[bit % 16], zero,
                            lambda n, four: n + F.call_function("shiftrightunsigned", four, lane)
                            .bitwiseAND(F.lit(0xFFFF)))
            return 2 * n > F.size(terms)
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), zero, lambda all_, bit: all_.bitwiseOR(
            F.when(won(bit), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(zero)))

    return let(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda words: let(
        F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1))),
        lambda terms: let(votes(terms), lambda counted: bits(terms, counted))))


def likeness(a: Column, b: Column) -> Column:
    """Cosine similarity, 0 to 1, that two fingerprints' differing bits tell of their texts."""
    return F.greatest(F.cos(F.bit_count(a.bitwiseXOR(b)) * (F.pi() / 64)), F.lit(0.0))


def similar_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3,
                         blocks: int = 5) -> DataFrame:
    """``query, fp``: all distinct ``fp`` of ``prints`` within ``radius`` bits of each query's ``fp``.

    The bits are cut into ``blocks``. Two fingerprints within the radius agree in
    ``blocks - radius`` of them at least, so there is a table for each choice of
    that many blocks, keyed by their bits; what meets in a table is verified.
    """
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(1 << bit for b in chosen for bit in range(cuts[b], cuts[b + 1]))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)

    def tables(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("fp").distinct().select(F.col("fp").alias(name), F.explode(F.array(*(
            F.struct(F.lit(n).alias("number"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
            for n, m in enumerate(masks)))).alias("key"))

    return (tables(queries, "query").join(tables(prints, "fp"), "key")
            .where(F.bit_count(F.col("query").bitwiseXOR(F.col("fp"))) <= radius)
            .select("query", "fp").distinct())


def count_similar(prints: DataFrame, asked: Column, radius: int = 3) -> DataFrame:
    """Adds ``n_similar`` to the rows that are ``asked`` for: how many rows' ``fp`` lie within ``radius`` bits.

    A row counts itself and its copies. ``prints`` should be a stored table. Other rows get null.
    """
    queries, others = prints.where(asked), prints.where(~F.coalesce(asked, F.lit(False)))
    held = prints.groupBy("fp").agg(F.count(F.lit(1)).alias("rows"))
    found = (similar_fingerprints(queries, prints, radius).join(held, "fp")
             .groupBy(F.col("query").alias("fp")).agg(F.sum("rows").alias("n_similar")))
    return (queries.join(found, "fp").select(*prints.columns, "n_similar")
            .union(others.withColumn("n_similar", F.lit(None).cast("long"))))


def in_ranges(rows: DataFrame, groups: int = 100_000, cuts: int = 100) -> DataFrame:
    """``rows`` cut into ``range``s of ``doc_id``, each with a ``guest``: the row after its last.

    The order is by descending ``doc_id``, nulls last and equal ids by ``text``;
    the first row follows the last. Ids are cut at ``cuts`` quantiles, so that a few far
    ids don't crowd the others together, and then evenly, into up to ``groups``
    ranges of about 1000 rows or more.
    """
    shares = [i / cuts for i in range(cuts + 1)]
    n, bounds = rows.agg(F.count("*"), F.percentile_approx("doc_id", shares, 100 * cuts)).first()
    bounds = sorted(set(bounds or [0]))
    pieces = min(groups, max(1, n // 1000)) // len(bounds) + 1
    widths = [(end - start) // pieces + 1 for start, end in zip(bounds, bounds[1:] + bounds[-1:], strict=True)]
    part = F.greatest(F.size(F.filter(F.lit(bounds), lambda b: b <= F.col("doc_id"))), F.lit(1)) - 1
    inner = F.floor((F.col("doc_id") - F.get(F.lit(bounds), part)) / F.get(F.lit(widths), part))
    # Ids beyond the outermost bounds belong to the first or last piece.
    place = part.cast("long") * pieces + F.greatest(F.least(inner, F.lit(pieces - 1)), F.lit(0))
    ranged = rows.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(place).cast("long"))
    heads = ranged.groupBy("range").agg(F.max("doc_id").alias("head"))
    # At most as many rows as ranges: one task sorts them, and they may be broadcast.
    down = Window.orderBy(F.desc("range"))
    after = F.coalesce(F.lead(F.struct("head")).over(down), F.first(F.struct("head")).over(down))
    heads = heads.select(F.col("range").alias("before"), after["head"].alias("head"))
    guests = rows.join(F.broadcast(heads), rows["doc_id"].eqNullSafe(heads["head"]))
    return (ranged.withColumn("guest", F.lit(False))
            .unionByName(guests.select(*rows.columns, F.col("before").alias("range"),
                                       F.lit(True).alias("guest"))))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its text with the second half overwritten.

    The last half of a text's characters gives way to as many from the start of
    the next document, in descending ``doc_id`` order. Returns ``doc_id,
    n_chars, edited, fp, edited_fp, next_fp`` for every row of ``docs``.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    rows = (in_ranges(texts).withColumn("fp", fingerprint(F.col("text")))
            .select("*", F.lead("text").over(order).alias("next_text"),
                    F.lead("fp").over(order).alias("next_fp"))
            .where(~F.col("guest")))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = rows.select("doc_id", n.alias("n_chars"), "fp", "next_fp", F.concat(
        F.substring("text", F.lit(1), n - half),
        F.substring("next_text", F.lit(1), half)).alias("edited"))
    return edited.withColumn("edited_fp", fingerprint(F.col("edited")))
