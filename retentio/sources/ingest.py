"""Ingest jobs: typed, de-duplicated tables partitioned by event date.

Writes replace only the date partitions present in the batch (dynamic
partition overwrite), so reloading a batch leaves the table unchanged.
Batches that may repeat or extend existing dates (late web logs) are first
merged with the stored rows of those dates in a staging folder, then swapped
in per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.text import collapse_spaces, nfc, norm_status, page_path
from retentio.operators.clean import PAYMENT_STATUSES, plan_changes_typed
from retentio.session import fresh_work_path
from retentio.sources.snapshots import path_exists, write_version


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions of ``partition_col`` present in ``df``.

    The REBALANCE hint lets adaptive execution cluster rows by partition
    value while splitting large values and merging small ones to the advisory
    partition size, so each date gets a few right-sized files rather than one
    file per task.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def touched_rows(table: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The rows of ``table`` whose ``column`` has a value that ``rows`` holds, such as its dates.

    The values are few and passed as literals, so only their partitions are listed and read.
    """
    values = [r[0] for r in rows.select(column).distinct().collect()]
    found = table.where(F.col(column).isin([v for v in values if v is not None]))
    return found.union(table.where(F.col(column).isNull())) if None in values else found


def merge_partitions(spark: SparkSession, batch: DataFrame, path: str, partition_col: str,
                     key: str) -> None:
    """Upsert ``batch`` into a partitioned table, one row per ``key``.

    The stored rows of the touched partitions are unioned with the batch,
    de-duplicated, staged, and then written over just those partitions, so
    the table is never overwritten while it is being read.  A first load has
    nothing stored to read, so it writes the de-duplicated batch directly.
    """
    if not path_exists(spark, path):
        write_partitions(batch.dropDuplicates([key]), path, partition_col)
        return
    stored = touched_rows(spark.read.parquet(path), batch, partition_col)
    merged = stored.unionByName(batch.select(*stored.columns)).dropDuplicates([key])
    staging = fresh_work_path(spark, "staging")
    write_partitions(merged, staging, partition_col)
    write_partitions(spark.read.parquet(staging), path, partition_col)


def clean_payments(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with an unknown status)."""
    typed = payments.withColumn("status", norm_status("status")) \
        .withColumn("pay_date", F.to_date("paid_at"))
    ok = F.col("status").isin(*PAYMENT_STATUSES)
    cols = ["payment_id", "user_id", "prod_id", "paid_at", "pay_date", "status", "amount",
            "coupon_amt", "pay_method", "fail_code"]
    good = typed.where(ok).select(*cols).distinct()  # repeated ids are exact copies
    bad = typed.where(~ok | F.col("status").isNull()).select(*cols) \
        .withColumn("reason", F.lit("unknown_status"))
    return good, bad


def ingest_payments(spark: SparkSession, payments: DataFrame, path: str,
                    quarantine_path: str) -> DataFrame:
    """Load payments; rows with an unknown status go to a new version of the quarantine table."""
    good, bad = clean_payments(payments)
    write_version(spark, bad, quarantine_path)
    write_partitions(good, path, "pay_date")
    return spark.read.parquet(path)


def clean_plan_changes(changes: DataFrame) -> DataFrame:
    return plan_changes_typed(changes).select(
        "change_id", "user_id", "prod_id", "changed_at", "change_date", "from_tier", "to_tier",
        "is_switch", "is_downgrade").distinct()  # repeated ids are exact copies


def ingest_plan_changes(spark: SparkSession, changes: DataFrame, path: str) -> DataFrame:
    write_partitions(clean_plan_changes(changes), path, "change_date")
    return spark.read.parquet(path)


WEB_LOG_COLUMNS = ["log_id", "user_id", "session_id", "event_ts", "received_at", "event_date",
                   "page_path", "query_norm", "prod_id", "device"]


def clean_web_logs(logs: DataFrame) -> DataFrame:
    """Normalised behaviour rows: lower-case user, URL path, NFC query, event date."""
    q = F.lower(collapse_spaces(nfc("search_query")))
    return logs.select(
        "log_id", F.lower("user_id").alias("user_id"), "session_id", "event_ts", "received_at",
        F.to_date("event_ts").alias("event_date"), page_path("page").alias("page_path"),
        F.when(q != "", q).alias("query_norm"), "prod_id", "device")


def ingest_web_logs(spark: SparkSession, logs: DataFrame, path: str) -> DataFrame:
    merge_partitions(spark, clean_web_logs(logs), path, "event_date", "log_id")
    return spark.read.parquet(path)
