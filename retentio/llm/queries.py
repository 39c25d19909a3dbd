"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import (exact_dedup, filter_audit, license_scan, mixing, near_dedup, neighbours, packing, repeats,
                          toxicity, url_rules, vector_dedup, warc)
from retentio.llm.url_rules import Rule
from retentio.session import fresh_work_path

TOXIC_FROM = 0.7
#: The share of a labelled table that teaches; the rest measures (crc32 of the id, modulo 3, is 1).
HELD_OUT = "pmod(crc32(cast(doc_id as string)), 3) = 1"


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def ranks_file() -> str:
    """The byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def toxicity_model(spark: SparkSession, docs: DataFrame, base: str) -> toxicity.SentenceModel:
    return toxicity.train(docs, read(spark, base, "labels").where(f"not ({HELD_OUT})"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score every document for toxicity and quote its offending sentences."""
    docs = read(spark, base, "documents")
    scored = toxicity.score(docs, toxicity_model(spark, docs, base)).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "sentences")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Decide which document of each exact text stays, through a new digest index."""
    found = exact_dedup.deduplicate(read(spark, base, "documents"), exact_dedup.create_index(spark))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group documents that share at least 80 % of their four-word shingles."""
    found = near_dedup.near_duplicates(read(spark, base, "documents"), shingle_words=4, percent=80)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def graded_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The labelled table for mixing: language and quality grade of each graded document."""
    graded = read(spark, base, "labels").select(F.col("doc_id").alias("id"), "quality")
    return graded.join(docs.select(F.col("doc_id").alias("id"), "lang"), "id").select(
        "id", F.concat("lang", F.lit(":"), F.col("quality").cast("string")).alias("domain"))


def raised_languages(totals: dict[str, float]) -> dict[str, float]:
    """Targets that raise smaller languages and shrink none; low-grade text keeps its present amount."""
    return mixing.smoothed_targets(totals, power=0.7, held={d for d in totals if d.endswith(":0")})


def balanced_languages(totals: dict[str, float]) -> dict[str, float]:
    """The same targets at the present size of the whole, so that larger languages give way."""
    raised = raised_languages(totals)
    scale = sum(totals.values()) / max(sum(raised.values()), 1.0)
    return {d: t * scale for d, t in raised.items()}


def mixing_rates(spark: SparkSession, base: str) -> DataFrame:
    """How often each document is to appear so that languages are better balanced at an unchanged total."""
    docs = read(spark, base, "documents")
    members, model = mixing.mix(docs, graded_languages(spark, docs, base), balanced_languages)
    rates = mixing.document_rates(members, model)
    return rates.select(F.col("id").alias("doc_id"), "n_tokens", "domain", "posteriors", "rate",
                        mixing.copies(F.col("rate"), F.col("id"), F.col("key")).alias("copies"))


def packed_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return packing.pack_documents(read(spark, base, "documents"), ranks_file()).withColumnRenamed(
        "id", "doc_id").drop("task")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives and read them back, copies as revisits."""
    path = fresh_work_path(spark, "archive")
    warc.write_archive(read(spark, base, "pages"), path)
    page = F.expr("try_cast(substring_index(record_id, ':', -1) as bigint)")
    return warc.read_archive(spark, path).where("problem is null").select(
        page.alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest",
        F.col("type").alias("record_type"),
        F.expr("try_cast(substring_index(refers_to, ':', -1) as bigint)").alias("refers_to"), "uri")


def without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that also starts elsewhere out of all documents."""
    found = repeats.remove_repeats(read(spark, base, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed",
                        F.size("removed").cast("long").alias("n_spans"), "kept_sha256", "removed")


#: Sections of sites to keep or leave out, then patterns for the pages no section rule covers.
SITE_RULES = [
    Rule("org/", "allow", 1), Rule("example.org/es/", "block", 1), Rule("example.org/en/1", "block", 1),
    Rule("com/fr/", "allow", 1), Rule("com/de/", "block", 1),
    *(Rule(f"{word}-*/", "block") for word in ("adult", "casino", "porn", "xxx")),
]


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its URL."""
    found = url_rules.judge(read(spark, base, "pages"), SITE_RULES)
    return found.select(F.col("id").alias("page_id"), "host", "path",
                        F.when(F.col("rank") == 1, F.col("pattern")).alias("rule"), "verdict", "pattern")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every license notice in all documents, with its place."""
    return license_scan.scan(read(spark, base, "documents"), license_scan.notices(spark)).withColumnRenamed(
        "id", "doc_id")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    found = neighbours.search(read(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id")


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five quality filters remove from each source, in every order they could run in."""
    labels = read(spark, base, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    measured = filter_audit.measure(read(spark, base, "documents"))
    return filter_audit.order_effects(filter_audit.failed_filters(measured).join(labels, "id", "left"))


def near_equal_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Group all vectors that links of cosine 0.95 or more connect."""
    return vector_dedup.similar_vectors(read(spark, base, "embeddings")).withColumnRenamed("id", "vec_id")
