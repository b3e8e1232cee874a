"""Fill-in-the-middle texts, filter audits and the shingle join against plain versions."""

import hashlib
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from churnscope.llm import fill_in_middle as fim, filter_audit, jobs, ngram_join
from tests.llm.conftest import TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def cut(doc_id, text):
    """A document's row, worked out over characters."""
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(t in text for t in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_middle_last_texts_equal_a_plain_version(spark):
    texts = [*TEXTS, "holds <S> a tag", "almost a tag <S", "<", " é\u0085ü 🙂 x "] * 12
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made = fim.fill_in_middle(docs)
    rows = made.withColumn("back", fim.restore(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r)[1:6] == cut(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")


def test_middle_last_texts_of_odd_rows(odd_docs, empty_docs):
    rows = fim.fill_in_middle(odd_docs, percent=100, unit="character").collect()
    assert len(rows) == odd_docs.count() and fim.fill_in_middle(empty_docs).count() == 0
    lengths = {i: len(t or "") for i, t in enumerate(TEXTS)}
    assert all(r.n == lengths[r.doc_id] for r in rows if r.doc_id is not None)
    assert all(0 <= r.prefix_chars + r.middle_chars <= r.n for r in rows if r.form != "plain")


def test_tags_that_could_be_mistaken_are_refused(odd_docs):
    with pytest.raises(ValueError):
        fim.fill_in_middle(odd_docs, tags=fim.Tags("<<", "<S>", "<M>"))


def test_characters_and_bytes_convert_both_ways():
    text = "aé日🙂 b́xyz" * 3
    index = fim.CharIndex(text.encode())
    for i in range(len(text) + 1):
        place = len(text[:i].encode())
        assert (index.chars(place), index.bytes(i)) == (i, place)


def fails(text):
    found = WORD.findall(text)
    return {"A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def audit(docs, labels):
    """Every step of every order, by applying the filters one after another."""
    out = {}
    failed = [(part or "", {**fails(t or ""), "E": any((o or "") == (t or "") and i is not None and
                                                         (d is None or i < d) for i, o, _ in docs)},
               labels.get(d, (0, 0))) for d, t, part in docs]
    for part in {p for p, _, _ in failed}:
        rows = [(f, l) for p, f, l in failed if p == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [x for x in left if x[0][name]]
                left = [x for x in left if not x[0][name]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f[name] for f, _ in rows) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for f, _ in rows),
                    sum(l[0] == 1 for _, l in gone), sum(l[1] == 1 for _, l in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_filter_audit_equals_applying_every_order(spark):
    good = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", good, good, good + " $", "word " * 70, "WORD " * 70, "ABC", good.upper(), good + "\x1c　é",
             "x#", good, "\x0bw " * 50]
    docs = [(i, t, ["a", "b", None, ""][i % 4]) for i, t in enumerate(texts * 2)] + [(None, good, "a"), (2, good, "b")]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 20)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(frame, marks, jobs.text_filters(), "E").collect()
    found = {tuple(r)[:3]: list(r)[3:] for r in rows}
    assert len(rows) == len(found) == 3 * 600
    assert found == audit(docs, labels)
    assert filter_audit.audit_filters(frame.where("false"), marks, jobs.text_filters(), "E").count() == 0


def groups(docs, words=4, percent=85):
    """Sets and components by comparing all documents with each other."""
    sets = []
    for _, text in docs:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = WORD.findall(w)
        sets.append({tuple(w[i:i + words]) for i in range(max(len(w) - words, 0) + 1)} if w else set())
    label = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return {docs[i][0]: (len(sets[i]), min(docs[j][0] for j in range(len(docs)) if label[j] == label[i]))
            for i in range(len(docs))}


@pytest.mark.parametrize("percent, block", [(85, 2048), (60, 8)])
def test_similar_documents_equal_comparing_all(spark, monkeypatch, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)  # small blocks split the tiles of these few rows
    texts = list(TEXTS)
    for n in (5, 12, 40, 130):  # chains of texts that differ ever more from the first, with copies
        words = [f"{n}w{i}" for i in range(n)]
        for k in range(14):
            words[(5 * k) % n] = f"new{k}"
            texts += [" ".join(words)] * (1 + k % 3 // 2)
        texts += [" ".join(words[i:] + words[:i]) for i in range(0, n, 3)][:10]
    docs = [(1000 - i, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in ngram_join.similar_documents(frame, percent=percent).collect()}
    assert found == groups(docs, percent=percent)


def test_similar_documents_of_odd_rows(odd_docs, empty_docs):
    rows = ngram_join.similar_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count() and ngram_join.similar_documents(empty_docs).count() == 0
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
