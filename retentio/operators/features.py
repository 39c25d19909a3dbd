"""Point-in-time billing, plan and behaviour features.

Every feature is a sum over the W days up to a feature date F
(``0 <= F - day < W``, UTC days), so events after F never change a row.

Plan, at any scale:

1. reduce events to one row per entity and day (partial aggregation, so a
   heavy account shrinks to at most one row per day before any shuffle);
2. bring the days of an entity together, and give each the few feature dates whose
   window covers it (``explode(filter(dates))``: at most ``W / spacing`` dates per row);
3. aggregate per (entity, feature date) with conditional sums for each W, and keep the
   results of an entity in one map by feature date;
4. equi-join these maps to the subscriptions, and only then give each subscription
   its rows: one for each date on which it is live.

No range join, no nested loop, and rows spread over dates are never shuffled or sorted
for a join.  Maps outgrow the size that Spark expects of them, so these are merge joins
and never broadcasts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.operators.clean import (
    behaviour_flags,
    dedupe,
    payment_status_ok,
    payments_typed,
    plan_changes_typed,
)
from retentio.operators.spine import dates_array, live_spine

WINDOWS = (14, 30)
MONEY = "decimal(22,2)"

PAYMENT_FEATURES = [f"{m}_{w}d" for w in WINDOWS
                    for m in ("fail_cnt", "succ_cnt", "coupon_amt", "refund_amt", "avg_amt")]
PLAN_FEATURES = [f"{m}_{w}d" for w in WINDOWS for m in ("switch_cnt", "downgraded")]
BEHAVIOUR_FEATURES = ["cancel_page_visit_14d", "faq_cancel_views_14d", "cancel_keyword_search_14d"]
STATIC_FEATURES = PAYMENT_FEATURES + PLAN_FEATURES + BEHAVIOUR_FEATURES


def explode_to_dates(daily: DataFrame, day_col: str, dates: Sequence[dt.date],
                     max_window: int) -> DataFrame:
    """Attach to each daily row every feature date F with ``0 <= F - day < max_window``."""
    day = F.col(day_col)
    covering = F.filter(dates_array(dates),
                        lambda f: (F.date_diff(f, day) >= 0) & (F.date_diff(f, day) < max_window))
    return (daily.withColumn("feature_date", F.explode(covering))
            .withColumn("lag_days", F.date_diff(F.col("feature_date"), day)))


def _in(w: int):
    return F.col("lag_days") < w


# --------------------------------------------------------------------------- payments

def daily_payments(payments: DataFrame) -> DataFrame:
    """Per (user_id, prod_id, pay_date): counts and sums of de-duplicated payments."""
    p = payment_status_ok(payments_typed(payments))
    p = dedupe(p.select("payment_id", "user_id", "prod_id", "pay_date", "status",
                        "amount", "coupon_amt"), ["payment_id"])
    succ = F.col("status") == "success"
    return p.groupBy("user_id", "prod_id", "pay_date").agg(
        F.sum(F.when(F.col("status") == "fail", 1).otherwise(0)).cast("bigint").alias("fail_cnt"),
        F.sum(F.when(succ, 1).otherwise(0)).cast("bigint").alias("succ_cnt"),
        F.sum(F.when(succ, F.col("coupon_amt"))).alias("coupon_amt"),
        F.sum(F.when(F.col("status") == "refund", F.col("amount"))).alias("refund_amt"),
        F.sum(F.when(succ, F.col("amount"))).alias("amt_sum"),
        F.count(F.when(succ, F.col("amount"))).alias("amt_n"),
    )


def payment_window_features(payments: DataFrame, dates: Sequence[dt.date],
                            windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Billing features per (user_id, prod_id, feature_date) with any payment in a window."""
    ex = explode_to_dates(daily_payments(payments).repartition("user_id", "prod_id"), "pay_date", dates, max(windows))
    aggs = []
    for w in windows:
        aggs += [
            F.sum(F.when(_in(w), F.col("fail_cnt")).otherwise(0)).cast("bigint").alias(f"fail_cnt_{w}d"),
            F.sum(F.when(_in(w), F.col("succ_cnt")).otherwise(0)).cast("bigint").alias(f"succ_cnt_{w}d"),
            F.coalesce(F.sum(F.when(_in(w), F.col("coupon_amt"))), F.lit(0)).cast(MONEY)
            .alias(f"coupon_amt_{w}d"),
            F.coalesce(F.sum(F.when(_in(w), F.col("refund_amt"))), F.lit(0)).cast(MONEY)
            .alias(f"refund_amt_{w}d"),
            F.sum(F.when(_in(w), F.col("amt_sum"))).alias(f"_amt_sum_{w}"),
            F.sum(F.when(_in(w), F.col("amt_n")).otherwise(0)).alias(f"_amt_n_{w}"),
        ]
    out = ex.groupBy("user_id", "prod_id", "feature_date").agg(*aggs)
    for w in windows:
        avg = F.when(F.col(f"_amt_n_{w}") > 0,
                     F.col(f"_amt_sum_{w}").cast("double") / F.col(f"_amt_n_{w}"))
        out = out.withColumn(f"avg_amt_{w}d", avg).drop(f"_amt_sum_{w}", f"_amt_n_{w}")
    return out


# --------------------------------------------------------------------------- plan changes

def daily_switches(plan_changes: DataFrame) -> DataFrame:
    """Per (user_id, prod_id, change_date): switch count and any downgrade."""
    c = plan_changes_typed(plan_changes).where(F.col("is_switch"))
    c = dedupe(c.select("change_id", "user_id", "prod_id", "change_date", "is_downgrade"),
               ["change_id"])
    return c.groupBy("user_id", "prod_id", "change_date").agg(
        F.count("*").alias("switch_cnt"),
        F.max(F.col("is_downgrade").cast("int")).alias("downgraded"))


def plan_window_features(plan_changes: DataFrame, dates: Sequence[dt.date],
                         windows: Sequence[int] = WINDOWS) -> DataFrame:
    ex = explode_to_dates(daily_switches(plan_changes).repartition("user_id", "prod_id"), "change_date", dates, max(windows))
    aggs = []
    for w in windows:
        aggs += [
            F.sum(F.when(_in(w), F.col("switch_cnt")).otherwise(0)).cast("bigint")
            .alias(f"switch_cnt_{w}d"),
            F.coalesce(F.max(F.when(_in(w), F.col("downgraded"))), F.lit(0)).cast("int")
            .alias(f"downgraded_{w}d"),
        ]
    return ex.groupBy("user_id", "prod_id", "feature_date").agg(*aggs)


# --------------------------------------------------------------------------- behaviour

def daily_behaviour(logs: DataFrame) -> DataFrame:
    """Per (user_key, day): cancel-page visits, cancel-FAQ views, cancel searches."""
    flags = dedupe(behaviour_flags(logs), ["log_id"])
    return flags.groupBy("user_key", "day").agg(
        F.count_if("is_cancel_visit").alias("cancel_page_visit"),
        F.count_if("is_faq_cancel").alias("faq_cancel_views"),
        F.count_if("is_cancel_search").alias("cancel_keyword_search"))


def behaviour_window_features(logs: DataFrame, dates: Sequence[dt.date],
                              window: int = 14) -> DataFrame:
    ex = explode_to_dates(daily_behaviour(logs).repartition("user_key"), "day", dates, window)
    return ex.groupBy("user_key", "feature_date").agg(
        *[F.sum(c).cast("bigint").alias(f"{c}_{window}d")
          for c in ("cancel_page_visit", "faq_cancel_views", "cancel_keyword_search")])


# --------------------------------------------------------------------------- spine joins

def _fill(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    for c in cols:
        if c.startswith("avg_amt"):
            continue
        if c.startswith(("coupon_amt", "refund_amt")):
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(MONEY)))
        elif c.startswith("downgraded"):
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("int"))
        else:
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return df


def _join_by_date(rows: DataFrame, feats: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the map ``name`` from feature date to the features that ``feats`` has for the row's ``keys``."""
    values = F.struct(*[c for c in feats.columns if c not in (*keys, "feature_date")])
    by_date = F.map_from_entries(F.collect_list(F.struct("feature_date", values)))
    return rows.join(feats.groupBy(*keys).agg(by_date.alias(name)).hint("merge"), list(keys), "left")


def _of_date(name: str, cols: Sequence[str]) -> list[Column]:
    return [F.element_at(name, F.col("feature_date"))[c].alias(c) for c in cols]


def _join_payments(rows: DataFrame, payments: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    return _join_by_date(rows, payment_window_features(payments, dates), ["user_id", "prod_id"], "_payments")


def _join_plans(rows: DataFrame, plan_changes: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    return _join_by_date(rows, plan_window_features(plan_changes, dates), ["user_id", "prod_id"], "_plans")


def _join_behaviour(rows: DataFrame, logs: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    keyed = rows.withColumn("user_key", F.lower("user_id"))
    return _join_by_date(keyed, behaviour_window_features(logs, dates), ["user_key"], "_behaviour").drop("user_key")


def attach_payment_features(spine: DataFrame, payments: DataFrame,
                            dates: Sequence[dt.date]) -> DataFrame:
    out = _join_payments(spine, payments, dates)
    return _fill(out.select(*spine.columns, *_of_date("_payments", PAYMENT_FEATURES)), PAYMENT_FEATURES)


def attach_plan_features(spine: DataFrame, plan_changes: DataFrame,
                         dates: Sequence[dt.date]) -> DataFrame:
    out = _join_plans(spine, plan_changes, dates)
    return _fill(out.select(*spine.columns, *_of_date("_plans", PLAN_FEATURES)), PLAN_FEATURES)


def attach_behaviour_features(spine: DataFrame, logs: DataFrame,
                              dates: Sequence[dt.date]) -> DataFrame:
    out = _join_behaviour(spine, logs, dates)
    return _fill(out.select(*spine.columns, *_of_date("_behaviour", BEHAVIOUR_FEATURES)), BEHAVIOUR_FEATURES)


def feature_table(state: DataFrame, payments: DataFrame, plan_changes: DataFrame, logs: DataFrame,
                  dates: Sequence[dt.date], label: Column, keep: Sequence[str] = ()) -> DataFrame:
    """One row per subscription and date of ``dates`` on which it is live, with every feature.

    ``label`` is computed from the columns of ``live_spine``; the columns ``keep`` of
    ``state`` are passed on.
    """
    # The widest maps come last, so that no shuffle carries them.
    subs = _join_behaviour(state, logs, dates)
    subs = _join_payments(_join_plans(subs, plan_changes, dates), payments, dates)
    rows = live_spine(subs, dates, [*keep, "_payments", "_plans", "_behaviour"])
    out = rows.select("sbsc_id", "feature_date", "user_id", "prod_id", label.alias("label"),
                      *_of_date("_payments", PAYMENT_FEATURES), *_of_date("_plans", PLAN_FEATURES),
                      *_of_date("_behaviour", BEHAVIOUR_FEATURES), *keep)
    return _fill(out, STATIC_FEATURES)
