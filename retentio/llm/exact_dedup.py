"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are reduced to
digests, merged with the index without moving it, and the digests it lacks are
appended.  Everything here is Spark SQL.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.common import stored, text_key, without_rows
from retentio.session import fresh_work_path


def normalised(text: Column) -> Column:
    """The text with only A-Z lower-cased; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def create_index(spark: SparkSession, id_type: str = "bigint", name: str | None = None, path: str | None = None,
                 buckets: int = 64) -> str:
    """Create an empty digest index and return its table name.

    It lies at ``path`` or in a new folder of the shared work folder.  Choose
    ``buckets`` so that the digests of one bucket fit a task's sort memory.
    """
    name = name or f"text_digests_{uuid.uuid4().hex[:12]}"
    path = path or fresh_work_path(spark, name)
    spark.sql(f"CREATE TABLE {name} (digest BINARY, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def _bucket_count(spark: SparkSession, index: str) -> int:
    rows = spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()
    return int(rows["data_type"])


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every document whether it stays, and add new texts to ``index``.

    Returns per input row: id, key (of the raw text), keep_id (whose text stays),
    group_size (rows of this batch with the same text), repeats (rows that equal
    the one that stays in id and text), kept and text_sha256.  Of equal new texts
    the largest id stays; a text the index already knows keeps its earlier id.
    Null ids stay only where a text has no other.  Running the same batch again
    changes nothing.
    """
    spark = docs.sparkSession
    batch = stored(docs.select(docs[id_col].alias("id"), text_key(docs[text_col]).alias("key"),
                               F.unhex(F.sha2(normalised(docs[text_col]), 256)).alias("digest")), "digests")
    groups = stored(
        batch.groupBy("digest", "id").count().groupBy("digest").agg(
            F.max(F.struct("id", "count")).alias("last"), F.sum("count").alias("group_size")), "digest-groups")
    known = spark.table(index)
    buckets = _bucket_count(spark, index)
    new = groups.join(known.hint("merge"), "digest", "left_anti").select("digest", F.col("last.id").alias("keep_id"))
    (new.repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))
    decided = groups.join(spark.table(index).hint("merge"), "digest").select(
        "digest", "keep_id", "group_size",
        F.when(F.col("last.id").eqNullSafe(F.col("keep_id")), F.col("last.count")).otherwise(0).alias("repeats"))
    return batch.join(decided, "digest").select(
        "id", "key", "keep_id", "group_size", "repeats", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each text that ``index`` did not know, all columns kept."""
    decided = deduplicate(docs, index, id_col, text_col)
    once = without_rows(docs, decided.where("not kept or repeats > 1"), id_col, text_col)
    repeated = decided.where("kept and repeats > 1").select(
        F.col("id").alias("same_id"), F.col("key").alias("same_key"), "text_sha256").distinct()
    rows = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"), text_key(docs[text_col]).alias("key"))
    again = rows.join(repeated, F.col("id").eqNullSafe(F.col("same_id")) & (F.col("key") == F.col("same_key")))
    return once.union(again.groupBy("text_sha256").agg(F.first("row").alias("row")).select("row.*"))
