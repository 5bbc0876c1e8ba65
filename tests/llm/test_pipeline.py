"""What each stage of the corpus pipeline keeps, with columns that are named like its own."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

CLASHING = ("score", "rejected", "margin", "row", "repeated", "tokens", "p", "copy", "_text", "_times")


@pytest.fixture(scope="module")
def docs(documents):
    return documents.withColumns({name: F.lit(f"made up {name}") for name in CLASHING})


def test_language_stage_drops_only_texts_without_a_language(spark, sf001, docs):
    kept = corpus_pipeline.known_language(spark, docs, sf001)
    assert kept.columns == docs.columns and kept.where("score = 'made up score' and `row` = 'made up row'").count() == kept.count()
    lost = docs.join(kept, "doc_id", "left_anti").select("text").collect()
    assert len(lost) < 0.02 * docs.count() and all(len(r.text or "") < 100 for r in lost)


def test_copies_stage_keeps_the_first_of_each_group(spark, sf001, docs):
    rows = [("a made up text of some length " * 3, i) for i in (7, 3, 9)] + [("another one, which differs from the others", 4), (None, 5), ("no id", None), ("no id", None)]
    made = spark.createDataFrame([*rows, rows[1]], "text string, doc_id long").withColumn("repeated", F.lit("x"))
    kept = corpus_pipeline.one_of_each_group(spark, made, sf001)
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect() if r.doc_id) == [(False, 3), (False, 4), (False, 5)]
    assert kept.where("doc_id is null").count() == 2 and kept.columns == made.columns


def test_mix_stage_meets_the_rates(spark, sf001, docs):
    from geoweave.llm import mixing

    labels = mixing.label_domains(spark.read.parquet(f"{sf001}/labels.parquet"))
    want = {r.doc_id: r.n for r in mixing.mix_rates(docs, labels, mixing.DOCUMENT_TARGETS).select("doc_id", mixing.copies(F.col("doc_id"), F.col("rate")).alias("n")).collect()}
    kept = corpus_pipeline.mixed_domains(spark, docs, sf001)
    found = {r.doc_id: r["count"] for r in kept.groupBy("doc_id").count().collect()}
    assert kept.columns == docs.columns and found == {i: n for i, n in want.items() if n} and len(found) < len(want)
