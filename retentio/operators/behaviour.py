"""Per-user daily cancel-intent counts, rolling 14-day totals, late-arrival effects."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators.clean import behaviour_flags, dedupe
from retentio.operators.features import explode_to_dates
from retentio.operators.spine import DEFAULT_FEATURE_DATES

COUNTS = ("cancel_page_visit", "faq_cancel_views", "cancel_keyword_search")
FLAGS = {"cancel_page_visit": "is_cancel_visit", "faq_cancel_views": "is_faq_cancel",
         "cancel_keyword_search": "is_cancel_search"}


def daily_counts(flags: DataFrame) -> DataFrame:
    """Per (user_id, day) counts from de-duplicated flagged logs."""
    return flags.groupBy(F.col("user_key").alias("user_id"), "day").agg(
        *[F.count_if(FLAGS[c]).cast("bigint").alias(c) for c in COUNTS])


def rolling_totals(daily: DataFrame, window: int = 14) -> DataFrame:
    """Add ``<count>_14d``: the sum over the user's days ``day-13 .. day``.

    A range window over the day number, partitioned by user; the rows are
    already one per user and active day, so a heavy account has at most one
    row per day.
    """
    w = (Window.partitionBy("user_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(window - 1), 0))
    out = daily
    for c in COUNTS:
        out = out.withColumn(f"{c}_{window}d", F.sum(c).over(w).cast("bigint"))
    return out


def behaviour_daily_totals(logs: DataFrame) -> DataFrame:
    """Batch form of the streaming behaviour table."""
    return rolling_totals(daily_counts(dedupe(behaviour_flags(logs), "log_id")))


def late_arrival_corrections(logs: DataFrame,
                             dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES,
                             window: int = 14) -> DataFrame:
    """Per user and feature date, 14-day counts with only on-time logs versus all logs.

    A log is on time for F when it arrived before F + 1 day (UTC).  Logs are
    reduced to (user, event day, arrival day) counts before being spread to
    feature dates.
    """
    flags = dedupe(behaviour_flags(logs), "log_id").withColumn("recv_day", F.to_date("received_at"))
    daily = flags.groupBy("user_key", "day", "recv_day").agg(
        *[F.count_if(FLAGS[c]).alias(c) for c in COUNTS])
    ex = explode_to_dates(daily, "day", dates, window)
    on_time = F.col("recv_day") <= F.col("feature_date")
    aggs = []
    for c in COUNTS:
        aggs += [F.sum(F.when(on_time, F.col(c)).otherwise(0)).cast("bigint").alias(f"{c}_on_time"),
                 F.sum(c).cast("bigint").alias(f"{c}_final")]
    g = ex.groupBy(F.col("user_key").alias("user_id"), "feature_date").agg(*aggs)
    differs = None
    for c in COUNTS:
        d = F.col(f"{c}_on_time") != F.col(f"{c}_final")
        differs = d if differs is None else differs | d
    return g.where(differs)
