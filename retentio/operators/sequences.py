"""Daily activity and the fixed-length sequences the LSTM reads.

The active days of a subscription are joined to it once, as maps by day that hold at most
one entry per day.  Each of its sequences is read from them last, idle days included, so
no row is made for a day and a feature date, and no finished sequence is sorted or joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.operators.clean import (
    CANCEL_PAGE,
    dedupe,
    payment_status_ok,
    payments_typed,
)
from retentio.functions.text import page_path
from retentio.operators.spine import live_spine

ACTIVITY_FIRST = dt.date(2026, 7, 1)
ACTIVITY_LAST = dt.date(2026, 12, 31)
DEFAULT_STEPS = 14
STEP_FIELDS = ("succ_cnt", "fail_cnt", "cancel_page_visit")


def _daily_payment_counts(payments: DataFrame) -> DataFrame:
    p = payment_status_ok(payments_typed(payments)).where(F.col("status").isin("success", "fail"))
    p = dedupe(p.select("payment_id", "user_id", "prod_id", "pay_date", "status"), ["payment_id"])
    return p.groupBy("user_id", "prod_id", F.col("pay_date").alias("day")).agg(
        F.count_if(F.col("status") == "success").alias("succ_cnt"),
        F.count_if(F.col("status") == "fail").alias("fail_cnt"))


def _daily_cancel_visits(logs: DataFrame) -> DataFrame:
    v = (logs.where(F.col("user_id").isNotNull() & (page_path("page") == CANCEL_PAGE))
         .select("log_id", F.lower("user_id").alias("user_key"), F.to_date("event_ts").alias("day")))
    return dedupe(v, ["log_id"]).groupBy("user_key", "day").agg(
        F.count("*").alias("cancel_page_visit"))


def daily_activity(state: DataFrame, payments: DataFrame, logs: DataFrame,
                   first: dt.date = ACTIVITY_FIRST, last: dt.date = ACTIVITY_LAST) -> DataFrame:
    """Per (sbsc_id, day) with any activity: successful and failed payments, cancel visits."""
    in_span = F.col("day").between(F.lit(first), F.lit(last))
    pay = _daily_payment_counts(payments).where(in_span)
    vis = _daily_cancel_visits(logs).where(in_span)
    subs = state.select("sbsc_id", "user_id", "prod_id", F.lower("user_id").alias("user_key"))
    a = subs.join(pay, ["user_id", "prod_id"]).select("sbsc_id", "day", "succ_cnt", "fail_cnt")
    b = subs.join(vis, ["user_key"]).select("sbsc_id", "day", "cancel_page_visit")
    both = (a.withColumn("cancel_page_visit", F.lit(0).cast("bigint"))
            .unionByName(b.withColumn("succ_cnt", F.lit(0).cast("bigint"))
                         .withColumn("fail_cnt", F.lit(0).cast("bigint"))))
    return both.groupBy("sbsc_id", "day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in STEP_FIELDS])


def _join_days(state: DataFrame, payments: DataFrame, logs: DataFrame, dates: Sequence[dt.date],
               steps: int) -> DataFrame:
    """Add to each subscription the counts of its days, as far as the sequences of ``dates`` reach."""
    in_span = F.col("day").between(F.lit(min(dates) - dt.timedelta(days=steps - 1)), F.lit(max(dates)))

    def by_day(daily: DataFrame, keys: list[str], counts: Sequence[str], name: str) -> DataFrame:
        entry = F.struct("day", F.struct(*counts))
        return daily.where(in_span).groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias(name)).hint("merge")

    paid = by_day(_daily_payment_counts(payments), ["user_id", "prod_id"], STEP_FIELDS[:2], "_paid")
    visits = by_day(_daily_cancel_visits(logs), ["user_key"], STEP_FIELDS[2:], "_visits")
    subs = state.withColumn("user_key", F.lower("user_id"))
    return subs.join(visits, ["user_key"], "left").join(paid, ["user_id", "prod_id"], "left").drop("user_key")


def _active_days() -> Column:
    """From the columns of ``_join_days``: the step of each active day since the start, as a map by day."""
    def count(name: str, day: Column, field: str) -> Column:
        return F.coalesce(F.element_at(name, day)[field].cast("double"), F.lit(0.0))

    def step(day: Column) -> Column:
        return F.struct(day, F.array(*[count("_paid", day, c) for c in STEP_FIELDS[:2]],
                                     *[count("_visits", day, c) for c in STEP_FIELDS[2:]]))

    none = F.array().cast("array<date>")
    days = F.array_union(*[F.coalesce(F.map_keys(c), none) for c in ("_paid", "_visits")])
    return F.map_from_entries(F.transform(F.filter(days, lambda day: day >= F.col("start_dt")), step))


def attach_active_days(state: DataFrame, payments: DataFrame, logs: DataFrame, dates: Sequence[dt.date],
                       steps: int = DEFAULT_STEPS) -> DataFrame:
    """Add ``active_days`` to each subscription, from which ``day_sequence`` reads the sequences of ``dates``."""
    return _join_days(state, payments, logs, dates, steps).select(*state.columns, _active_days().alias("active_days"))


def day_sequence(steps: int = DEFAULT_STEPS) -> Column:
    """The sequence of the ``steps`` days up to ``feature_date``, oldest first, idle days zero."""
    zero = F.array(*[F.lit(0.0) for _ in STEP_FIELDS])
    return F.array(*[F.coalesce(F.element_at("active_days", F.date_sub("feature_date", back)), zero)
                     for back in reversed(range(steps))]).alias("seq")


def build_sequences(labels: DataFrame | Column, state: DataFrame, payments: DataFrame, logs: DataFrame,
                    dates: Sequence[dt.date], steps: int = DEFAULT_STEPS) -> DataFrame:
    """One ``steps``-day sequence per label row, oldest day first, idle days zero.

    ``labels`` holds the label rows, whose feature dates are ``dates``.  As a column of
    ``live_spine`` it labels every subscription live on ``dates`` instead, and no label
    row is shuffled.  Days before the subscription started count as idle.
    """
    if isinstance(labels, Column):
        # A row without an id belongs to no subscription, so all its days are idle.
        days = F.when(F.col("sbsc_id").isNotNull(), F.col("active_days"))
        subs = attach_active_days(state, payments, logs, dates, steps).withColumn("active_days", days)
        return live_spine(subs, dates, ["active_days"]).select(
            "sbsc_id", "feature_date", labels.alias("label"), day_sequence(steps))
    days = _join_days(state, payments, logs, dates, steps).select("sbsc_id", "start_dt", "_paid", "_visits")
    rows = labels.groupBy("sbsc_id").agg(F.collect_list(F.struct("feature_date", "label")).alias("rows"))
    return (rows.join(days.hint("merge"), "sbsc_id", "left").withColumn("active_days", _active_days())
            .select("sbsc_id", "active_days", F.inline("rows"))
            .select("sbsc_id", "feature_date", "label", day_sequence(steps)))
