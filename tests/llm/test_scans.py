import re

from churnscope.llm import decontamination, licences, url_rules

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def read(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_passages_equal_brute_force(spark, odd_docs, empty_docs):
    long = "one two three four five six seven eight nine ten eleven twelve thirteen"
    items = [(1, "CAT sat, on"), (2, long), (2, "moon"), (10, long + " fourteen"), (3, None), (4, "!!"), (5, "É été"), (None, "stop")]
    texts = [(100, "x " + long.replace(" ", ", ") + " y"), (101, "zero " * 17 + long[4:] + " " + long), (102, "é été"),
             (103, "É été"), (104, " ".join(long.split()[:9]))]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = []
    for row in docs.collect():
        words, hit, ids = read(row.text), set(), set()
        for item, text in items:
            wanted = read(text)
            size = min(10, len(wanted))
            windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else ()
            for i in range(len(words)):
                if tuple(words[i:i + size]) in windows:
                    hit |= {*range(i, i + size)}
                    ids |= {str(item)} - {"None"}
        expected.append((row.doc_id, len(words), len(hit), sorted(ids)))
    for block in (3, 1000):
        found = decontamination.find_passages(docs, benchmark, block=block).drop("text_hash").collect()
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    kept = decontamination.drop_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns
    assert kept.count() == sum(e[2] == 0 for e in expected[:odd_docs.count()])
    assert decontamination.find_passages(empty_docs, benchmark).count() == 0
    assert decontamination.find_passages(docs, benchmark.where("false")).where("n_hit > 0").count() == 0


def test_passages_in_a_very_long_text(spark):
    item = "one two three four five six seven eight nine ten eleven"
    text = "word " * 150_000 + item + " word" * 150_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([("a", item)], "item_id string, text string")).first()
    assert (found.n_words, found.n_hit, found["items"]) == (300_011, 11, ["a"])


def test_licence_phrases(spark, odd_docs, empty_docs):
    texts = ["CC-BY and cc, by; All rights\nreserved. by cc", "the GNU General Public License, version 3.",
             "general public", None, "Licensed under the Apache License, Version 2.0.", "Released under the MIT License.",
             "License public general license", "Licensed under CC BY-NC 4.0.", "license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert found[0].phrase_starts == [0, 3, 5] and found[0].phrase_labels == ["cc-by", "reserved"]
    assert found[1].phrase_starts == [2] and found[1].labels == ["gpl", "gpl-3.0"] and found[1].score == 1
    assert [found[i].labels for i in (2, 3, 6, 8)] == [[], [], [], []]
    assert [found[i].labels for i in (4, 5, 7)] == [["apache-2.0"], ["mit"], ["cc-by", "cc-by-nc"]]
    assert found[3].n_words == 0 and found[3].score == 0
    assert licences.scan_licences(odd_docs).count() == odd_docs.count()
    assert licences.scan_licences(empty_docs).count() == 0


def test_licences_in_other_wordings(spark):
    texts = {"Distributed under the Apache License, Version 2.0": ["apache-2.0"], "under MIT License": ["mit"],
             "MIT License": ["mit"], "Covered by the Mozilla Public License, v. 2.0.": ["mpl-2.0"],
             "subject to the Mozilla Public License Version 1.1": [],
             "GNU Affero General Public License version 3": ["gpl"]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert [found[i].labels for i in range(len(texts))] == list(texts.values())
    assert found[0].score == 7 / 8 and found[1].score == 2 / 3


def test_url_rules(spark):
    # Made-up addresses.
    urls = [None, "no host", "http://", "HTTP://A.Example.NET/en/x?y", "https://example.net/de/", "http://example.com/de/1#z",
            "http://notexample.com/de/1", "http://x.example.org/fr/", "http://x.example.org/fr", "http://a.net", "a://b.org/q/://c"]
    urls += [f"http://h{i}.example.net/bad/{i}" for i in range(40)] + ["http://h.example.org/bad/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    allow, block = ["example.net/en/", "org/fr/"], ["net/", "example.com/de/"]
    found = {r.page_id: r for r in url_rules.judge_urls(pages, allow, block).collect()}
    assert len(found) == len(urls)
    assert [found[i].rule for i in range(11)] == [None, None, None, "example.net/en/", "net/", "example.com/de/", None,
                                                  "org/fr/", None, None, None]
    assert (found[3].host, found[3].path) == ("a.example.net", "/en/x")
    assert (found[10].host, found[10].path) == ("b.org", "/q/://c")
    assert found[0].host == found[0].path == "" and found[0].verdict == "allow"
    assert found[len(urls) - 1].verdict == "block"  # learned: /bad goes with blocked hosts
    assert url_rules.judge_urls(pages.where("false"), allow, block).count() == 0
    repeated = url_rules.judge_urls(pages.union(pages), allow, block)
    assert repeated.count() == 2 * len(urls)


def test_blocked_section_does_not_block_its_whole_domain(spark):
    # Made-up addresses.
    urls = ([f"http://a{i % 5}.example.com/de/{i}" for i in range(40)] + [f"http://b{i % 5}.example.net/en/{i}" for i in range(40)]
            + [f"http://b{i % 5}.example.net/bad/{i}" for i in range(40)])
    open_urls = ["http://a1.example.com/en/x", "http://a1.example.com/fr/x", "http://a1.example.com/bad/x"]
    pages = spark.createDataFrame(list(enumerate(open_urls + urls)), "page_id long, url string")
    found = url_rules.judge_urls(pages, ["example.net/en/"], ["net/", "example.com/de/"])
    verdicts = {r.page_id: r.verdict for r in found.where("rule is null").collect()}
    assert verdicts == {0: "allow", 1: "allow", 2: "block"}


def test_equally_certain_rules_that_disagree_allow(spark):
    # Made-up addresses.
    urls = [f"http://a{i}.example.net/{part}/{i}" for i in range(40) for part in ("good", "bad")] + ["http://x.org/good/bad/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(pages, ["example.net/good/"], ["example.net/bad/"])
    assert [r.verdict for r in found.where("rule is null").collect()] == ["allow"]
