import random

import pytest
from pyspark.sql import functions as F

from churnscope.llm import jobs, language_id, quality


def test_held_out_languages_and_odd_texts(spark, data_root, odd_docs, empty_docs):
    data_dir = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, data_dir).join(docs, "doc_id").where("held_out and lang is not null")
    right, clean = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                             F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.97 and clean > 0.99
    model = language_id.fit_language_model(odd_docs.withColumn("lang", F.lit("xx")))
    odd = odd_docs.select("text", language_id.language(F.col("text"), model).alias("l")).collect()
    assert {r.text for r in odd if r.l.lang_pred == "und"} == {None, "", "  \n\t ", "123 --- !!"}
    assert all(0 <= r.l.score <= 1 for r in odd)
    nothing = language_id.fit_language_model(empty_docs.withColumn("lang", F.lit("xx")))
    assert odd_docs.select(language_id.language(F.col("text"), nothing)["lang_pred"]).distinct().count() == 1


def test_long_text_in_an_unknown_language_is_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text", "lang")
    # Made-up labelled rows that tell nothing about their language.
    empty = spark.createDataFrame([("", "es"), ("123", "es"), ("A.", "es"), ("De.", "fr")], "text string, lang string")
    model = language_id.fit_language_model(docs.union(empty))
    finnish = ("Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki "
               "ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä. ") * 3
    far = spark.createDataFrame([(finnish,)], "text string")
    assert not far.select(language_id.language(F.col("text"), model)["accepted"]).first()[0]
    known = docs.where(F.col("text").rlike("[a-z]")).select(language_id.language(F.col("text"), model)["accepted"].alias("a"))
    assert known.where("not a").count() == 0


def test_held_out_quality_and_odd_texts(spark, data_root, odd_docs, empty_docs):
    data_dir = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    found = jobs.document_quality(spark, data_dir).join(labels, "doc_id").where("held_out and quality is not null")
    by_label = dict(found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect())
    assert by_label[0] > 0.85 and by_label[1] > 0.98
    model = quality.fit_quality_model(odd_docs.withColumn("label", F.lit(1)))
    assert all(0 <= r[0] <= 1 for r in odd_docs.select(quality.quality(F.col("text"), model)).collect())
    untrained = quality.fit_quality_model(empty_docs.withColumn("label", F.lit(1)))
    assert {r[0] for r in odd_docs.select(quality.quality(F.col("text"), untrained)).collect()} == {0.5}


def test_pipeline_keeps_clean_documents_once(spark, tmp_path, word_tokenizer):
    import corpus_pipeline
    dice = random.Random(1)
    words = ["river", "stone", "the", "of", "window", "garden", "and", "silver", "road", "under", "light", "a"]
    texts = [" ".join(dice.choices(words, k=120)) for _ in range(30)]
    passage = " ".join(dice.choices(words, k=30))
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*texts, texts[0], texts[1] + " " + passage, None, "..."])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == list(range(30))


def test_language_stage_without_labels_keeps_documents(spark):
    import corpus_pipeline
    docs = spark.createDataFrame([(1, "plain text", None), (2, "123", None), (3, None, None), (4, "é", None)],
                                 "doc_id long, text string, lang string")
    with pytest.warns(UserWarning, match="language label"):
        kept = corpus_pipeline.known_language(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {1, 4} and kept.columns == docs.columns
