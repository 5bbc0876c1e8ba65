"""Prepares a training corpus: language, near copies, domain mix, then token counts.

Each stage gets what its predecessor kept, and its decisions take effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import jaccard_join, language, mixing, pieces, shared


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents whose language can't be told."""
    dictionaries = language.learn(docs.where(~language.held_out(F.col("doc_id"))))
    judged = language.identify(docs.select(F.struct(*docs.columns).alias("row"), "text"), dictionaries, ("row",))
    return judged.where(~F.col("rejected")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group of near copies; documents without an id stay.

    Of rows that repeat an id, one stays.
    """
    grouped = shared.stored(jaccard_join.similar_documents(docs), "groups")
    ids = grouped.where("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("first"), (F.count("*") > 1).alias("repeated"))
    # A stored table of ids has a known size: while it is small, Spark sends it to the texts and not the texts to it.
    settled = shared.stored(ids.where("repeated or first < doc_id"), "settled-ids")
    alone = docs.join(settled.select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(settled.where("repeated and first = doc_id").select("doc_id"), "doc_id", "left_semi")
    return alone.unionByName(repeated.dropDuplicates(["doc_id"])).select(*docs.columns)


def mixed_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Uses every document as often as the domains' target weights ask, so some go and some repeat."""
    labels = mixing.label_domains(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return mixing.mixed(docs, labels, mixing.DOCUMENT_TARGETS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens: how many there are, and digests of the ids and of the text decoded from them."""
    return pieces.encoding_digests(docs, pieces.read_model())


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("domain mix", mixed_domains),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = shared.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
