"""Licence phrases in documents, found through their rarest words.

Licence texts are kept as words in order. A document is first searched for the
rarest word of each text's key phrase (highest inverse document frequency among
the licence texts); where it stands, the key phrase must be there word for word.
The text's other words may differ; they count towards the score.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, functions as F

from churnscope.llm.words import words


@dataclass(frozen=True)
class Licence:
    label: str
    text: str  # its words in order
    key: str  # the part that has to be there in full


PHRASES = [Licence("cc-by", "cc by", "cc by"),
           Licence("gpl", "general public license", "general public license"),
           Licence("reserved", "all rights reserved", "all rights reserved")]

# Wordings by which common licences are known, in their notices or opening sentences.
LICENCES = [
    Licence("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Licence("bsd", "redistribution and use in source and binary forms with or without modification",
            "use in source and binary forms"),
    Licence("cc-by-nc", "cc by nc", "cc by nc"),
    Licence("cc-by-sa", "cc by sa", "cc by sa"),
    Licence("gpl-3.0", "gnu general public license version 3", "gnu general public license version 3"),
    Licence("mit", "the mit license", "mit license"),
    Licence("mit", "permission is hereby granted free of charge to any person obtaining a copy",
            "hereby granted free of charge to any person obtaining"),
    Licence("mpl-2.0", "subject to the terms of the mozilla public license",
            "subject to the terms of the mozilla public license"),
    Licence("mpl-2.0", "the mozilla public license version 2 0", "mozilla public license version 2"),
    Licence("mpl-2.0", "the mozilla public license v 2 0", "mozilla public license v 2"),
]


def key_place(licence: Licence) -> int:
    """Place in the licence's text where its key phrase begins."""
    text, key = licence.text.split(), licence.key.split()
    return next(i for i in range(len(text)) if text[i:i + len(key)] == key)


def rarest(licence: Licence, among: list[Licence]) -> tuple[int, str]:
    """Place in the key phrase and word of its highest inverse document frequency."""
    def rarity(word: str) -> float:
        return log(len(among) / sum(word in other.text.split() for other in among))
    return min(enumerate(licence.key.split()), key=lambda p: (-rarity(p[1]), -len(p[1]), p[0]))


def starts(licence: Licence, among: list[Licence]) -> Column:
    """Places of ``w`` (words of a document) where the licence begins, from ``rare``.

    Below 0 if the document begins within the licence's text.
    """
    place, anchor = rarest(licence, among)
    key, offset = licence.key.split(), key_place(licence)
    begins = F.transform(F.filter("rare", lambda r: r["word"] == anchor), lambda r: r["at"] - place)
    return F.transform(F.filter(begins, lambda at: F.when(at >= 0, F.slice(
        "w", F.greatest(at + 1, F.lit(1)), len(key)) == F.array(*map(F.lit, key))).otherwise(False)),
        lambda at: at - offset)


def scan_licences(docs: DataFrame, phrases: list[Licence] | None = None,
                  licences: list[Licence] | None = None) -> DataFrame:
    """Licence phrases of every row of ``docs``, which needs ``doc_id`` and ``text``.

    Returns ``doc_id, n_words, phrase_starts`` (ascending word places from 0 of
    all ``phrases``), ``phrase_labels``, ``labels`` (those of ``licences`` too;
    both distinct and sorted) and ``score``: the greatest share of the words of
    a found text that stand in place. Null and empty texts have none of these.
    """
    phrases, licences = phrases or PHRASES, licences or LICENCES
    every = [*phrases, *licences]
    anchors = sorted({rarest(x, every)[1] for x in every})
    found = (docs.select("doc_id", words(F.col("text")).alias("w"))
             .withColumn("rare", F.filter(
                 F.transform("w", lambda word, i: F.struct(word.alias("word"), i.alias("at"))),
                 lambda r: r["word"].isin(anchors)))
             .select("doc_id", "w", F.array(*(F.struct(
                 F.lit(x.label).alias("label"), F.lit(n < len(phrases)).alias("phrase"),
                 F.lit(x.text.split()).alias("text"), starts(x, every).alias("starts"))
                 for n, x in enumerate(every))).alias("all"))
             .select("doc_id", "w", F.filter("all", lambda x: F.size(x["starts"]) > 0).alias("found")))
    bases = F.filter("found", lambda x: x["phrase"])

    def labels(of: Column) -> Column:
        return F.array_sort(F.array_distinct(F.transform(of, lambda x: x["label"])))

    def in_place(x: Column) -> Column:
        """Greatest share of a text's words that stand where they should."""
        return F.array_max(F.transform(x["starts"], lambda start: F.size(F.filter(
            F.transform(x["text"], lambda word, i: F.coalesce(F.get("w", start + i) == word, F.lit(False))),
            lambda same: same)) / F.size(x["text"])))

    return found.select(
        "doc_id", F.size("w").alias("n_words"),
        F.array_sort(F.flatten(F.transform(bases, lambda x: x["starts"]))).alias("phrase_starts"),
        labels(bases).alias("phrase_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", in_place)), F.lit(0.0)).alias("score"))
