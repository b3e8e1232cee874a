"""Exact join of documents whose sets of word shingles are alike.

Like sets share one of their first few shingles, whatever fixed order these are put
in. So each set is listed in one tile for each of these shingles and its band of
sizes; only sets of one tile are compared. Rare shingles come first, which keeps the
tiles small. Signatures, bitmaps in which every shingle flips one bit, bound the
overlap of two sets from above. Pairs that pass connect sets to families, and only within
these are the shingles themselves compared, so that each set's are moved once.

Tiles and families are compared in blocks of a bounded size. A task skips sets that it has
already found connected, so that a group of copies gives about as many links as it has
members. Sets in different blocks meet afterwards: those outside the largest group are
compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from churnscope.llm.near_dedup import components
from churnscope.operators.joins import join_small
from churnscope.session import run_dir

FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so that every word of a shingle counts
COUNTED = np.uint64(1 << 62)  # shingles below are counted: nearly all of a set's first ones are
MOST_FREQUENT = 1_000_000
BLOCK = 1024  # sets in a block, about
BLOCK_SHINGLES = 1 << 21  # in all sets of a block, about; 16 MB
SET = "doc_id long, doc long, digest long, node long, n long, signature binary, tiles array<long>"


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    A-Z count as lower case; words part at ASCII white space. A text of fewer words
    is one shingle; one without words has none.
    """
    found = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    count = len(found) - min(words, len(found)) + 1 if found else 0
    joined = np.zeros(count, np.uint64)
    for i in range(min(words, len(found))):
        joined = joined * FACTOR + hashes[i:i + count]
    return np.unique(joined)


def band(n: int) -> int:
    """Sets of more than ``2 ** (band - 1)`` and up to ``2 ** band`` shingles are in one band."""
    return max(n - 1, 0).bit_length()


def signature(hashes: np.ndarray, width: int) -> np.ndarray:
    """A bitmap of ``width`` bits, 64 or a larger power of two; every shingle flips a bit."""
    flips = np.bincount((hashes & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.uint64)


def fold(sign: np.ndarray, size: int) -> np.ndarray:
    """The signature of ``size`` numbers that the same set would have."""
    return np.bitwise_xor.reduce(sign.reshape(-1, size), axis=0)


def frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of shingles that stand in many documents, and their counts.

    They only decide the order of shingles, so the join is right with any list. All
    documents are counted: each task counts its own and reports what it met twice.
    At most ``MOST_FREQUENT`` are above the threshold.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[np.ndarray] = []
        for batch in batches:
            for text in batch.column(0):
                found = shingles(text.as_py(), words)
                seen.append(found[:np.searchsorted(found, COUNTED)])
        values, counts = np.unique(np.concatenate(seen or [np.zeros(0, np.uint64)]), return_counts=True)
        often = counts > 1
        yield pa.record_batch([values[often].view(np.int64), counts[often]], names=["shingle", "n"])

    folder = run_dir(docs.sparkSession, "shingles")
    (docs.select(F.col("text").cast("binary")).mapInArrow(count, "shingle long, n long")
     .groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 3").write.parquet(folder))
    counted = docs.sparkSession.read.parquet(folder)
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = counted.where(F.col("n") > total // MOST_FREQUENT).toPandas()
    hashes = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["n"].to_numpy(np.int64)[order]


def first_shingles(hashes: np.ndarray, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The shingles of which a like set has at least one among its own first ones."""
    common, counts = frequent
    place = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    count = np.where(common[place] == hashes, counts[place], 0) if len(common) else np.zeros(len(hashes))
    overlap = -(-percent * len(hashes) // 100)
    return hashes[np.lexsort((hashes, count))][:len(hashes) - overlap + 1]


def describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's set: its hash ``node``, size, signature and tiles."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(frequent_shingles(docs, words))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"node": [], "n": [], "signature": [], "tiles": []}
            for text in batch.column("text"):
                hashes = shingles(text.as_py(), words)
                n, at = len(hashes), band(len(hashes))
                keys = first_shingles(hashes, percent, shared.value) if n else hashes
                tiles = keys * FACTOR + np.uint64(at)
                if at and percent * n <= 100 << (at - 1):  # like sets may be in the band below
                    tiles = np.concatenate([tiles, keys * FACTOR + np.uint64(at - 1)])
                for name, value in zip(out, (xxhash.xxh3_64_intdigest(hashes.tobytes()), n,
                                             signature(hashes, max(64, 2 << at)).tobytes(), tiles.view(np.int64))):
                    out[name].append(value)
            columns = [pa.array(np.array(out["node"], np.uint64).view(np.int64)), pa.array(out["n"], pa.int64()),
                       pa.array(out["signature"], pa.binary()), pa.array(out["tiles"], pa.list_(pa.int64()))]
            yield pa.record_batch([*batch.columns[:3], *columns], names=["doc_id", "doc", "digest", *out])

    return docs.select(F.col("doc_id").cast("long"), *document_key(docs),
                       F.col("text").cast("binary")).mapInArrow(sets, SET)


def document_key(docs: DataFrame) -> list[Column]:
    """Columns that together find a document again; an id alone may be null or repeated."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"),
            F.xxhash64("text").alias("digest")]


def stored_shingles(nodes: DataFrame, sets: DataFrame, docs: DataFrame, words: int, folder: str) -> DataFrame:
    """``node, value``: the shingles of the given sets, hashed again from a text of each.

    ``sets`` names a document of each set. Only these texts are moved: their names are
    broadcast up to a bound, and shuffled beyond it.
    """
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [shingles(text.as_py(), words).tobytes() for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.binary())], names=["node", "value"])

    spark = docs.sparkSession
    nodes.join(sets.select("node", "doc", "digest"), "node").write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")
    texts = docs.select(*document_key(docs), F.col("text").cast("binary").alias("text"))
    (join_small(texts, named, ["doc", "digest"], "inner", named.count()).select("node", "text")
     .mapInArrow(hashed, "node long, value binary").dropDuplicates(["node"])
     .write.parquet(f"{folder}/shingles"))
    return spark.read.parquet(f"{folder}/shingles")


def connect(rows: pa.Table, percent: int, exact: bool) -> pa.Table:
    """``a, b``: links between alike sets of a block that connect all that can be connected in it.

    Sets that ``ask`` are compared with those that ``answer``. Sets of one ``label`` are
    connected already. ``value`` has a set's signature, or its shingles if ``exact``. Signatures
    bound the overlap; the likeliest pairs come first, and their shingles decide if known.
    """
    rows = rows.sort_by("n")
    node, n = rows["node"].to_numpy(), rows["n"].to_numpy()
    ask, answer = (rows[c].to_numpy() for c in ("ask", "answer"))
    label = rows["label"].to_numpy().copy()
    sets = [np.frombuffer(value.as_py(), np.uint64) for value in rows["value"]]
    if exact:
        width = max(64, 4 << band(int(n[-1])))
        signs = np.stack([signature(hashes, width) for hashes in sets])
    else:
        size = min(map(len, sets))
        signs = np.stack([fold(sign, size) for sign in sets])

    def alike(i: int, j: int) -> bool:
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return 100 * common >= percent * (n[i] + n[j] - common)

    links = []
    least, most = np.searchsorted(n, -(-percent * n // 100)), np.searchsorted(n, 100 * n // percent, side="right")
    for i in np.flatnonzero(ask):
        j = np.arange(least[i], most[i])
        j = j[answer[j] & (label[j] != label[i]) & ((j > i) | ~ask[j])]
        both = n[j] + n[i]
        bound = (both - np.bitwise_count(signs[j] ^ signs[i]).sum(axis=1, dtype=np.int64)) // 2
        fits = 100 * bound >= percent * (both - bound)
        j = j[fits][np.argsort(-bound[fits], kind="stable")]
        while len(j):
            other, j = j[0], j[1:]
            if not exact or alike(i, other):
                links.append((node[i], node[other]))
                label[label == label[other]] = label[i]
                j = j[label[j] != label[i]]
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def parts(members: str, total: str) -> Column:
    """Blocks needed for so many members with so many shingles in total."""
    return F.ceil(F.greatest(F.col(members) / BLOCK, F.col(total) / BLOCK_SHINGLES)).cast("int")


def part(count: str) -> Column:
    """The block, of ``count``, that a set of a tile is dealt to."""
    return F.pmod(F.xxhash64("node", "tile"), F.col(count)).cast("int")


def each(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def across_blocks(tiles: DataFrame, found: DataFrame) -> DataFrame:
    """Blocks in which the sets outside each tile's largest group meet all others of the tile."""
    labelled = (tiles.join(found, "node", "left")
                .select("tile", "node", "n", "parts", F.coalesce("component", "node").alias("label")))
    groups = labelled.groupBy("tile", "label").agg(F.count("*").alias("members"), F.sum("n").alias("total"))
    largest = groups.groupBy("tile").agg(F.max(F.struct("members", "total", "label")).alias("top"),
                                         F.sum("members").alias("members"), F.sum("total").alias("total"))
    few = (largest.withColumn("members", F.col("members") - F.col("top.members"))
           .withColumn("total", F.col("total") - F.col("top.total")).where("members > 0")
           .select("tile", F.col("top.label").alias("main"), parts("members", "total").alias("few")))
    mixed = labelled.join(few, "tile")
    asking = (mixed.where("label != main").withColumn("x", part("few")).withColumn("y", F.explode(each("parts")))
              .withColumn("ask", F.lit(True)))
    answering = (mixed.withColumn("x", F.explode(each("few"))).withColumn("y", part("parts"))
                 .withColumn("ask", F.lit(False)))
    return asking.unionByName(answering).withColumn("answer", ~F.col("ask"))


def connected(members: DataFrame, values: DataFrame, percent: int, exact: bool) -> DataFrame:
    """``node, component`` of the sets that ``connect`` links with others of their tile.

    ``members`` has ``tile, node, n``, ``values`` the ``value`` of each node. Both are stored.
    """
    spark, folder = members.sparkSession, run_dir(members.sparkSession, "links")

    def links(blocks: DataFrame, name: str) -> DataFrame:
        (blocks.select("tile", "x", "y", "node", "n", "label", "ask", "answer").join(values, "node")
         .groupBy("tile", "x", "y").applyInArrow(lambda rows: connect(rows, percent, exact), "a long, b long")
         .write.parquet(f"{folder}/{name}"))
        return spark.read.parquet(f"{folder}/{name}")

    sizes = (members.groupBy("tile").agg(F.min("node").alias("hub"), F.count("*").alias("members"),
                                         F.sum("n").alias("total"))
             .select("tile", "hub", parts("members", "total").alias("parts")))
    tiles = members.join(sizes, "tile")
    # One member of a tile is in all its blocks, which connects groups that are dealt to several.
    own = F.when(F.col("node") == F.col("hub"), each("parts")).otherwise(F.array(part("parts")))
    within = links(tiles.withColumn("x", F.explode(own)).withColumn("y", F.lit(0))
                   .withColumn("label", F.col("node")).withColumn("ask", F.lit(True))
                   .withColumn("answer", F.lit(True)), "within")
    found, large = components(within), tiles.where("parts > 1")
    if large.isEmpty():
        return found
    more = links(across_blocks(large, found), "across")
    if more.isEmpty():
        return found
    return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def like_groups(sets: DataFrame, listed: DataFrame, docs: DataFrame, words: int,
                percent: int) -> DataFrame:
    """``node, component`` of the sets that are linked with another one.

    ``sets`` has distinct nodes, ``listed`` the tiles of each, repeats included.
    Everything that later steps read again is stored in the shared folder.
    """
    spark, folder = sets.sparkSession, run_dir(sets.sparkSession, "similar")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    several = listed.groupBy("tile").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = stored(listed.join(several.select("tile"), "tile").distinct(), "shared")
    # Like sets share many tiles. Tiles with the same members (and so the same xor) count once.
    same = shared.groupBy("tile").agg(F.bit_xor("node").alias("same"))
    tiles = stored(shared.join(same, "tile").select(F.col("same").alias("tile"), "node").distinct()
                   .join(sets.select("node", "n"), "node"), "tiles")
    families = connected(tiles, sets.select("node", F.col("signature").alias("value")), percent, exact=False)
    members = stored(families.select(F.col("component").alias("tile"), "node")
                     .join(sets.select("node", "n"), "node"), "families")
    hashed = stored_shingles(members.select("node"), sets, docs, words, folder)
    return connected(members, hashed, percent, exact=True)


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked if their sets of distinct shingles of ``words`` words have
    ``percent`` of their union in common, at least. ``component_id`` is the smallest id
    that links reach, itself included; null ids are passed over unless a group has no
    other. Texts that are null or have no words are linked with nothing. Repeated rows
    are linked like any copies. Sets are told apart by a 64-bit hash.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "shingle-sets")
    describe(docs, words, percent).write.parquet(f"{folder}/all")
    every = spark.read.parquet(f"{folder}/all")
    (every.where("n > 0").groupBy("node")
     .agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("doc", "digest")).alias("at"),
          F.max("n").alias("n"), F.max("signature").alias("signature"))
     .select("node", "doc_id", "at.*", "n", "signature").write.parquet(f"{folder}/distinct"))
    sets = spark.read.parquet(f"{folder}/distinct")
    listed = every.select("node", F.explode("tiles").alias("tile"))
    groups = like_groups(sets, listed, docs, words, percent)
    named = sets.select("node", "doc_id").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (every.select("doc_id", "node", F.col("n").alias("n_shingles"))
            .join(named.join(least, "component").select("node", "component_id"), "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))
