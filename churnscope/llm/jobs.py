"""Jobs over the text tables of a data folder; each takes ``(spark, data_dir)``.

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR
names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from churnscope.llm import (decontamination, fill_in_middle, filter_audit, fingerprints, language_id,
                            lexicon_bpe, licences, near_dedup, ngram_join, quality, token_counts,
                            token_files, url_rules)
from churnscope.session import run_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the checksum of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a 2048-token context."""
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"),
                                       tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token files; per document its place, length and checksum."""
    path = run_dir(spark, "tokens")
    token_files.write_token_files(table(spark, data_dir, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out of learning."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language_id.fit_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language_id.language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return lexicon_bpe.encode_documents(table(spark, data_dir, "documents"),
                                        tokenizer_file("word_bpe_49k.json"), digests=True)


def quality_model(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> quality.QualityModel:
    """Learned from up to ``rows`` labels outside the held-out fifth, picked by a hash of their ids.

    So few labels are broadcast, and no text of ``docs`` is shuffled to meet them.
    """
    known = (labels.where((fold("doc_id", 5) != 0) & F.col("quality").isNotNull())
             .select("doc_id", F.col("quality").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return quality.fit_quality_model(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"),
                                     rows)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document and the class it gives at a threshold of 0.3."""
    docs = table(spark, data_dir, "documents")
    model = quality_model(docs, table(spark, data_dir, "labels"))
    return (docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                        quality.quality(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest document id of its near-duplicate group."""
    found = near_dedup.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and a digest of the items."""
    found = decontamination.find_passages(table(spark, data_dir, "documents"),
                                          table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to an edited text and to the next document.

    For ids divisible by 100, ``n_similar`` counts the documents within 3 bits, among all.
    """
    folder = run_dir(spark, "fingerprints")
    (fingerprints.compare_with_edits(table(spark, data_dir, "documents"))
     .withColumn("edited", F.sha2("edited", 256)).write.parquet(folder))
    found = fingerprints.count_similar(spark.read.parquet(folder), F.col("doc_id") % 100 == 0)

    def digits(fp: str) -> Column:
        return F.lpad(F.lower(F.hex(fp)), 16, "0")

    return found.select(
        "doc_id", F.col("n_chars").cast("long"), F.col("edited").alias("edited_sha256"),
        digits("fp").alias("fingerprint"), digits("edited_fp").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
        fingerprints.likeness(F.col("fp"), F.col("next_fp")).alias("near_next"), "n_similar")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page's URL, by explicit rules or those mined from them."""
    return url_rules.judge_urls(table(spark, data_dir, "pages"),
                                allow=["example.net/en/", "org/fr/"],
                                block=["net/", "example.com/de/"])


def licence_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document names a licence, and which licences it names."""
    found = licences.scan_licences(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").cast("long").alias("first_word"),
        F.array_max("phrase_starts").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the result.

    The second digest is of the text rebuilt from the result alone.
    """
    made = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))


def text_filters() -> dict[str, Column]:
    """Conditions under which a text fails: short, repetitive, in capitals, with symbols."""
    text, space = F.col("text"), r"[\x20\x09-\x0D]+"
    found = F.array_remove(F.split(text, space), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(found) < 50,
            "B": 100 * F.size(F.array_distinct(found)) < 65 * F.size(found),
            "C": 100 * capitals > 5 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What four text filters and the removal of repeated texts take from each source, in any order."""
    return filter_audit.audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"),
                                      text_filters(), repeats="E")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shingles of each document and the smallest id of its group of similar documents."""
    return ngram_join.similar_documents(table(spark, data_dir, "documents"))
