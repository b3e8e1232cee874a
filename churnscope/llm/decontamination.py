"""Finding passages of a benchmark in documents.

A window is 10 consecutive words of a benchmark item. Any occurrence of it in a
document spans exactly one place divisible by 6 at which its 5-word runs can
start, so only those places are hashed and looked up in a broadcast table of
the items' 5-word runs. Each match is then verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from churnscope.llm.words import words
from churnscope.session import run_dir


def run_length(window: int) -> int:
    return (window + 1) // 2


def run_hash(text_words: Column, at: Column, window: int) -> Column:
    """Hash of the run of words that starts at ``at`` (from 0).

    Words are looked up one by one, as slicing copies the whole text each time.
    """
    return F.xxhash64(F.lit(window), *(F.get(text_words, at + i) for i in range(run_length(window))))


def item_runs(benchmark: DataFrame, window: int) -> tuple[DataFrame, list[int]]:
    """Each run of the items' words with the words around it, and the window lengths in use.

    An item of fewer words than ``window`` is one window of its own length.
    """
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                              words(F.col("text")).alias("w"))
             .where(F.size("w") > 0).withColumn("window", F.least(F.size("w"), F.lit(window))))
    lengths = sorted(r[0] for r in items.select("window").distinct().collect())
    runs = None
    for length in lengths:
        spare = length - run_length(length)  # words of a window before or after a run
        at = F.col("at")
        part = (items.where(F.col("window") == length)
                .select("item_id", "w", F.explode(F.sequence(
                    F.lit(0), F.size("w") - run_length(length))).alias("at"))
                .select("item_id", F.lit(length).alias("window"),
                        run_hash(F.col("w"), at, length).alias("run"),
                        F.least(at, F.lit(spare)).alias("before"),
                        F.slice("w", F.greatest(at - spare, F.lit(0)) + 1,
                                F.least(at, F.lit(spare)) + length).alias("around")))
        runs = part if runs is None else runs.union(part)
    if runs is None:
        return benchmark.sparkSession.createDataFrame(
            [], "window int, run long, before int, around array<string>, items array<string>"), []
    return (runs.groupBy("window", "run", "before", "around")
            .agg(F.collect_set("item_id").alias("items")), lengths)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  block: int = 200_000) -> DataFrame:
    """``doc_id, text_hash, n_words, n_hit, items`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. ``n_hit`` counts the words inside any occurrence of a window,
    ``items`` lists the ids, as sorted strings, of the items with one. Null and
    empty texts have no words. The benchmark's runs are broadcast in blocks of
    about ``block``, each held against all documents.
    """
    runs, lengths = item_runs(benchmark, window)
    blocks = max(1, -(-runs.count() // block))
    text_words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                             F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w")
                             ).withColumn("n_words", F.size("w"))

    def places(length: int) -> Column:
        """Where runs are looked up, each with the words that a window around the run may have."""
        run = run_length(length)
        spare = length - run
        return F.when(F.size("w") >= length, F.transform(
            F.sequence(F.lit(0), F.size("w") - run, F.lit(spare + 1)),
            lambda at: F.struct(at.alias("at"), run_hash(F.col("w"), at, length).alias("run"),
                                F.array(*(F.get("w", at + i) for i in range(-spare, length))).alias("near")))
        ).otherwise(F.array().cast("array<struct<at:int,run:bigint,near:array<string>>>"))

    # Every document also looks up one run that always matches, so that it has a row.
    no_words = F.array().cast("array<string>")
    always = F.array(F.struct(F.lit(-1).alias("at"), F.lit(0).cast("long").alias("run"), no_words.alias("near")))
    # Its words are not needed beside the probes, or each of them would carry the whole text.
    probes = text_words.select("row", "doc_id", "text_hash", "n_words", F.explode(
        F.concat(always, *map(places, lengths))).alias("probe"))
    always_row = docs.sparkSession.range(1).select(
        F.lit(1).alias("window"), F.lit(0).cast("long").alias("run"), F.lit(0).alias("before"),
        no_words.alias("around"), no_words.alias("items"))
    first = F.col("probe.at") - F.col("before")  # the document's place for the words around
    ahead = F.size("probe.near") - F.col("window") - F.col("before")  # their place in ``near``
    same = F.transform(F.filter(
        F.sequence(F.lit(0), F.size("around") - F.col("window")),
        lambda k: F.slice("probe.near", ahead + k + 1, F.col("window")) == F.slice("around", k + 1, F.col("window"))),
        lambda k: first + k)
    starts = F.when(F.size("around") > 0, same).otherwise(F.array().cast("array<int>"))
    hits = None
    for number in range(blocks):
        part = runs.where(F.pmod("run", F.lit(blocks)) == number)
        found = (probes.join(F.broadcast(part.unionByName(always_row)), F.col("probe.run") == F.col("run"))
                 .withColumn("starts", starts).where("probe.at < 0 or size(starts) > 0")
                 .select("row", "doc_id", "text_hash", "n_words", "items", F.flatten(F.transform(
                     "starts", lambda s: F.sequence(s, s + F.col("window") - 1))).alias("hit")))
        hits = found if hits is None else hits.union(found)
    return (hits.groupBy("row")
            .agg(F.first("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"),
                 F.first("n_words").alias("n_words"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .drop("row"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no window of the benchmark.

    What was found is stored first: from its size Spark sees whether it can be
    broadcast, so that texts are shuffled only if very many documents are hit.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "contaminated")
    (find_passages(docs, benchmark, window).where("n_hit > 0")
     .select(F.col("doc_id").alias("found_id"), "text_hash").distinct().write.parquet(folder))
    found = spark.read.parquet(folder)
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"])
                     & (F.xxhash64(docs["text"]) == found["text_hash"]), "left_anti")
