"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.llm import exact_dedup, mixing, near_dedup, packing, queries, toxicity
from retentio.llm.common import stored, without_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = stored(toxicity.score(docs, queries.toxicity_model(spark, docs, sf_dir)).drop("sentences"), "toxicity")
    return without_rows(docs, scored.where(f"score >= {queries.TOXIC_FROM}"), "doc_id", "text")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each exact text."""
    return exact_dedup.drop_duplicates(docs, exact_dedup.create_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, 80 % alike)."""
    return near_dedup.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that smaller languages gain weight; none is dropped."""
    labelled = queries.graded_languages(spark, docs, sf_dir)
    _, model = mixing.mix(docs, labelled, queries.raised_languages, least_rate=1.0)
    return mixing.repeat_documents(docs, model)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens."""
    return packing.pack_documents(docs, queries.ranks_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing each stage's result for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
