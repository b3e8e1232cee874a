"""Cleaning a corpus of documents for language-model training, stage by stage.

Each stage takes the documents its predecessor kept, decides over all of them
and returns those it keeps; the last one returns their token ids.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope.llm import decontamination, language_id, lexicon_bpe, near_dedup, quality
from churnscope.llm.jobs import quality_model, table, tokenizer_file
from churnscope.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter or far from every language of the corpus.

    If no document has a language label, all with a letter are kept, with a warning.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        warnings.warn("no document has a language label; all documents with a letter are kept")
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.language(F.col("text"), model)["accepted"])


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are good with a probability of less than 0.3."""
    model = quality_model(docs, table(spark, data_dir, "labels"))
    return docs.where(quality.quality(F.col("text"), model) >= 0.3)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the remaining documents and the text they decode to."""
    return lexicon_bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", distinct_texts),
    ("benchmark passages", free_of_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; each result is stored and reread."""
    docs, folder = table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
