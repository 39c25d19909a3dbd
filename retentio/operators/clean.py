"""Cleaning steps shared by features and ingest jobs.

The raw tables repeat rows exactly (same id, same values).  Filters that only
read a row's own values are applied *before* de-duplication, so the shuffle
that removes copies carries only the rows a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.text import cancel_keyword_match, nfc, norm_status, page_path

PAYMENT_STATUSES = ("success", "fail", "refund")
CANCEL_PAGE = "/subscription/cancel"
FAQ_CANCEL_PAGE = "/faq/cancel"
SEARCH_PAGE = "/search"


def payments_typed(payments: DataFrame) -> DataFrame:
    """Payments with normalised status and UTC payment day (copies kept)."""
    return (payments
            .withColumn("status", norm_status("status"))
            .withColumn("pay_date", F.to_date("paid_at")))


def dedupe(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose repeated keys are exact copies.

    Because copies agree on every column, a ``distinct`` over the projected
    columns keeps one row per key; it plans as a hash aggregate with
    map-side combining, where ``dropDuplicates(key)`` would sort.  ``key``
    documents the identity the caller relies on.
    """
    del key
    return df.distinct()


def plan_changes_typed(changes: DataFrame) -> DataFrame:
    """Plan changes with change day and switch / downgrade flags (copies kept)."""
    is_switch = F.coalesce(F.col("from_tier").isNotNull()
                           & (F.col("from_tier") != F.col("to_tier")), F.lit(False))
    return (changes
            .withColumn("change_date", F.to_date("changed_at"))
            .withColumn("is_switch", is_switch)
            .withColumn("is_downgrade", is_switch & (F.col("to_tier") < F.col("from_tier"))))


def behaviour_flags(logs: DataFrame) -> DataFrame:
    """Signed-in logs with lower-cased user, event day and cancel-intent flags.

    Only rows with at least one flag are returned; copies are kept.
    """
    relevant = (logs.where(F.col("user_id").isNotNull())
                .withColumn("_path", page_path("page"))
                .where(F.col("_path").isin(CANCEL_PAGE, FAQ_CANCEL_PAGE, SEARCH_PAGE)))
    # NFC runs only on search rows that survived the cheap JVM-side filters.
    query = F.lower(nfc(F.when(F.col("_path") == SEARCH_PAGE, F.col("search_query"))))
    flagged = relevant.select(
        "log_id", F.lower("user_id").alias("user_key"), F.to_date("event_ts").alias("day"),
        "received_at", (F.col("_path") == CANCEL_PAGE).alias("is_cancel_visit"),
        (F.col("_path") == FAQ_CANCEL_PAGE).alias("is_faq_cancel"),
        ((F.col("_path") == SEARCH_PAGE) & cancel_keyword_match(query)).alias("is_cancel_search"))
    return flagged.where(F.col("is_cancel_visit") | F.col("is_faq_cancel") | F.col("is_cancel_search"))


def payment_status_ok(df: DataFrame) -> DataFrame:
    return df.where(F.col("status").isin(*PAYMENT_STATUSES))
