import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from churnscope.llm import fingerprints, near_dedup


def reference_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reference_components(prints, distance):
    found = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in found:
            for b in found:
                if (a ^ b).bit_count() <= distance and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_near_duplicates_equal_brute_force(odd_docs, empty_docs):
    found = near_dedup.near_duplicates(odd_docs).collect()
    docs = odd_docs.collect()
    prints = {reference_print(r.text) for r in docs}
    group = reference_components(prints, 2)
    expected = []
    for row in docs:
        own = group[reference_print(row.text)]
        ids = [r.doc_id for r in docs if r.doc_id is not None and group[reference_print(r.text)] == own]
        expected.append((row.doc_id, reference_print(row.text), min(ids, default=None)))
    assert sorted(((r.doc_id, r.fp % 2**64, r.component_id) for r in found), key=str) == sorted(expected, key=str)
    assert near_dedup.near_duplicates(empty_docs).count() == 0


@pytest.mark.parametrize("crowd", [1, 200])
def test_links_connect_all_fingerprints_within_distance(spark, crowd):
    dice = random.Random(3)
    prints = set()
    for _ in range(25):  # chains of fingerprints that drift apart bit by bit
        value = dice.getrandbits(64)
        for _ in range(8):
            prints.add(value)
            for _ in range(dice.randint(1, 4)):
                value ^= 1 << dice.randrange(64)
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    found = dict(near_dedup.components(near_dedup.links(frame, 2, crowd)).collect())
    by_bits = reference_components([p % 2**64 for p in signed], 2)
    groups = {}
    for p in signed:
        groups.setdefault(by_bits[p % 2**64], set()).add(found.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len({min(g) for g in groups.values()}) == len(groups)


def test_plans_allow_enough_bits_for_any_number_of_rows():
    import numpy as np
    both = np.full((64, 64), 0.25) + np.eye(64) / 4
    for rows in (10, 10**6, 10**11):
        parts = near_dedup.plan_parts(rows, both, 2)
        bits = [b for group, _ in parts for b in group]
        assert len(bits) == len(set(bits))
        # However two differing bits fall, some part allows those that fall in it.
        for a in range(64):
            for b in range(a):
                assert any((a in group) + (b in group) <= t for group, t in parts)


def test_one_document_of_each_group_stays_with_all_columns(odd_docs, empty_docs):
    kept = near_dedup.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    groups = near_dedup.near_duplicates(odd_docs).select("component_id").distinct().count()
    assert kept.count() == groups
    assert near_dedup.drop_near_duplicates(empty_docs).count() == 0


def test_fingerprints_vote_by_word_pairs(spark):
    texts = [None, "", "one", "one two three two one", "b c " * 20000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = dict(rows.select("i", fingerprints.fingerprint(F.col("text"))).collect())
    pairs = rows.select("i", F.split(F.coalesce("text", F.lit("")), r"\s+").alias("w")).select("i", F.posexplode("w").alias("p", "a"), "w")
    hashes = {}
    for i, h in pairs.select("i", F.xxhash64("a", F.get("w", F.col("p") + 1))).collect():
        hashes.setdefault(i, []).append(h % 2**64)
    for i, votes in hashes.items():
        assert found[i] % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in votes) > len(votes))
    assert found[0] == found[1]


def test_edits_take_the_next_document(odd_docs, empty_docs):
    found = fingerprints.compare_with_edits(odd_docs).collect()
    docs = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()),
                  key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    expected = []
    for (doc_id, text), (_, following) in zip(docs, docs[1:] + docs[:1], strict=True):
        half = len(text) // 2
        expected.append((doc_id, len(text), hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()))
    assert sorted(((r.doc_id, r.n_chars, hashlib.sha256(r.edited.encode()).hexdigest()) for r in found), key=str) == sorted(expected, key=str)
    assert fingerprints.compare_with_edits(empty_docs).count() == 0


def test_following_document_over_many_ranges(spark):
    docs = spark.range(0, 9000, 3).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    for row in fingerprints.compare_with_edits(docs).collect():
        text, following = str(row.doc_id), str((row.doc_id - 3) % 9000)
        half = len(text) // 2
        assert row.edited == text[:len(text) - half] + following[:half]


def test_search_finds_all_within_the_radius(spark):
    dice = random.Random(5)
    near = [dice.getrandbits(63) for _ in range(30)]
    for p in near[:20]:
        for _ in range(dice.randint(1, 5)):
            p ^= 1 << dice.randrange(63)
        near.append(p)
    frame = spark.createDataFrame([(p,) for p in near], "fp long")
    found = {tuple(r) for r in fingerprints.similar_fingerprints(frame.limit(25), frame).collect()}
    queries = [r.fp for r in frame.limit(25).collect()]
    assert found == {(a, b) for a in queries for b in near if (a ^ b).bit_count() <= 3}


def test_similar_documents_are_counted_with_their_copies(spark):
    dice = random.Random(6)
    near = [dice.getrandbits(63) for _ in range(20)]
    near += [p ^ (1 << dice.randrange(63)) ^ (1 << dice.randrange(63)) for p in near] + near[:7] * 3
    rows = spark.createDataFrame(list(enumerate(near)) + [(None, near[0])], "doc_id long, fp long")
    found = fingerprints.count_similar(rows, F.col("doc_id") % 10 == 0).collect()
    assert len(found) == len(near) + 1
    for row in found:
        asked = row.doc_id is not None and row.doc_id % 10 == 0
        assert row.n_similar == (sum((row.fp ^ p).bit_count() <= 3 for p in [*near, near[0]]) if asked else None)


def test_far_ids_do_not_crowd_the_others_into_one_range(spark):
    ids = spark.range(100_000).union(spark.range(10**15, 10**15 + 1)).selectExpr("id doc_id", "'' text")
    sizes = [r["count"] for r in fingerprints.in_ranges(ids).where("not guest").groupBy("range").count().collect()]
    assert sum(sizes) == 100_001 and max(sizes) < 5000
