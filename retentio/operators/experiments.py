"""Experiment arms and business KPIs: churn, coupon conversion, send volume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.scoring import risk_level
from retentio.functions.text import norm_status
from retentio.operators.clean import dedupe

DEFAULT_SALT = "retention-2026h2"
KPI_FROM = dt.date(2026, 7, 1)
KPI_TO = dt.date(2026, 12, 31)
REDEEM_DAYS = 30


def arm_bucket(user_id: Column, salt: str = DEFAULT_SALT) -> Column:
    """Stable bucket 0-99 of a user: the first 8 hex digits of md5(salt ':' lower(user_id)) mod 100."""
    digest = F.md5(F.concat(F.lit(salt + ":"), F.lower(user_id)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def arm_of(bucket: Column, treatment_pct: int = 50) -> Column:
    return F.when(bucket < treatment_pct, "treatment").otherwise("control")


def ab_assign(users: DataFrame, salt: str = DEFAULT_SALT, treatment_pct: int = 50) -> DataFrame:
    """Stable arm per user from its bucket; the same user always lands in the same arm."""
    return users.select("user_id", arm_bucket(F.col("user_id"), salt).alias("bucket")).withColumn(
        "arm", arm_of(F.col("bucket"), treatment_pct))


def issued_coupons(action_log: DataFrame) -> DataFrame:
    """Issued coupon actions (one per id) with the coupon id from the payload."""
    a = dedupe(action_log, "id").where((F.col("action_type") == "coupon")
                                       & (F.col("result") == "issued"))
    return a.withColumn("coupon_id", F.get_json_object("payload", "$.coupon_id"))


def coupon_payments(payments: DataFrame) -> DataFrame:
    p = payments.where((norm_status("status") == "success") & (F.col("coupon_amt") > 0))
    return dedupe(p.select("payment_id", "user_id", "prod_id", "paid_at"), "payment_id")


def redeemed_ids(coupons: DataFrame, payments: DataFrame, keys: list[str],
                 days: int = REDEEM_DAYS) -> DataFrame:
    """Ids of coupons followed by a coupon payment of the same ``keys`` within ``days`` days.

    Each coupon is spread over the ``days + 1`` calendar days its window
    touches, then semi-joined to payments on (keys, day) with the exact time
    bounds, so no coupon is ever paired with a whole payment history.
    """
    spread = coupons.select("id", *keys, "created_at", F.explode(F.sequence(
        F.to_date("created_at"),
        F.to_date(F.col("created_at") + F.expr(f"INTERVAL {days} DAYS")))).alias("day"))
    pay = payments.select(*keys, F.col("paid_at"), F.to_date("paid_at").alias("day"))
    cond = [spread[k] == pay[k] for k in keys] + [
        spread["day"] == pay["day"], pay["paid_at"] >= spread["created_at"],
        pay["paid_at"] <= spread["created_at"] + F.expr(f"INTERVAL {days} DAYS")]
    return spread.join(pay, cond, "left_semi").select("id").distinct()


def coupon_redemption(action_log: DataFrame, payments: DataFrame) -> DataFrame:
    coupons = issued_coupons(action_log)
    hit = redeemed_ids(coupons, coupon_payments(payments), ["user_id", "prod_id"]) \
        .withColumn("_r", F.lit(1))
    out = coupons.join(hit, "id", "left")
    g = out.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"), "coupon_id").agg(
        F.count("*").alias("issued"), F.count("_r").alias("redeemed"))
    return g.withColumn("rate", F.col("redeemed") / F.col("issued"))


def send_volume_monthly(action_log: DataFrame) -> DataFrame:
    a = dedupe(action_log, "id")
    is_send = F.col("result").isin("issued", "sent")
    g = a.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"), "action_type").agg(
        F.count("*").alias("attempted"), F.count_if(is_send).alias("sends"),
        F.count_distinct(F.when(is_send, F.col("user_id"))).alias("users"))
    return g.select("month", "action_type", "attempted", "sends", "users")


def churn_rate_monthly(state: DataFrame, first: dt.date = KPI_FROM,
                       last: dt.date = KPI_TO) -> DataFrame:
    """Per month and product: subscriptions live at the month's start and those ending in it."""
    months, d = [], first.replace(day=1)
    while d <= last:
        months.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    start, end = F.col("start_dt"), F.col("sbsc_end_dt")
    live = F.filter(F.array(*[F.lit(m) for m in months]),
                    lambda m: (start <= m) & (end.isNull() | (end > m)))
    rows = state.select("prod_id", "sbsc_end_dt", F.explode(live).alias("month"))
    churned = F.col("sbsc_end_dt") <= F.last_day("month")
    g = rows.groupBy("month", "prod_id").agg(F.count("*").alias("live_at_start"),
                                             F.count_if(churned).alias("churned"))
    return g.withColumn("churn_rate", F.col("churned") / F.col("live_at_start"))


def campaign_kpis(arms: DataFrame, state: DataFrame, events: DataFrame, action_log: DataFrame,
                  payments: DataFrame, high_from: float = 0.70, first: dt.date = KPI_FROM,
                  last: dt.date = KPI_TO) -> DataFrame:
    """Per arm: churn rate, sends, high-risk coupon conversion."""
    churned = (state.where(F.col("sbsc_end_dt").between(F.lit(first), F.lit(last)))
               .select("user_id").distinct().withColumn("_churned", F.lit(1)))
    log = dedupe(action_log, "id")
    sends = (log.where(F.col("result").isin("issued", "sent"))
             .groupBy("user_id").agg(F.count("*").alias("_sends")))
    high = (events.where(F.col("score").isNotNull() & (F.col("score") >= F.lit(high_from)))
            .select("user_id").distinct().withColumn("_high", F.lit(1)))
    coupons = issued_coupons(action_log)
    coupon_users = coupons.select("user_id").distinct().withColumn("_coupon", F.lit(1))
    converted_ids = redeemed_ids(coupons, coupon_payments(payments), ["user_id"])
    converted = (coupons.join(converted_ids, "id", "left_semi").select("user_id").distinct()
                 .withColumn("_conv", F.lit(1)))
    u = (arms.join(churned, "user_id", "left").join(sends, "user_id", "left")
         .join(high, "user_id", "left").join(coupon_users, "user_id", "left")
         .join(converted, "user_id", "left"))
    hc = F.col("_high").isNotNull() & F.col("_coupon").isNotNull()
    g = u.groupBy("arm").agg(
        F.count("*").alias("users"), F.count("_churned").alias("churned"),
        F.coalesce(F.sum("_sends"), F.lit(0)).cast("bigint").alias("sends"),
        F.count("_high").alias("high_risk"),
        F.count_if(hc).alias("coupon_users"),
        F.count_if(hc & F.col("_conv").isNotNull()).alias("converted"))
    return g.select("arm", "users", "churned",
                    (F.col("churned") / F.col("users")).alias("churn_rate"), "sends", "high_risk",
                    "coupon_users", "converted",
                    F.when(F.col("coupon_users") > 0, F.col("converted") / F.col("coupon_users"))
                    .alias("conversion"))


def daily_active_users_approx(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct signed-in users per UTC day (HyperLogLog++), exact row counts."""
    signed = logs.where(F.col("user_id").isNotNull())
    return signed.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.approx_count_distinct(F.lower("user_id"), rsd).alias("users"),
        F.count("*").alias("rows"))


def churn_uplift_by_segment(state: DataFrame, events: DataFrame, products: DataFrame,
                            salt: str = DEFAULT_SALT, treatment_pct: int = 50,
                            first: dt.date = KPI_FROM, last: dt.date = KPI_TO) -> DataFrame:
    """Churn of treatment against control per product category and risk level.

    The units are subscriptions live at some time in [first, last] whose
    (user, product) was scored in that span; the segment is the category of
    the product and the risk level of the highest such score.  A unit has
    churned when it ended within the span.  ``uplift`` is the control churn
    rate minus the treatment churn rate: how much churn the retention
    actions removed in that segment.

    The arm is a pure function of the user id, computed on each row, so no
    join to the subscriber table is needed; the highest score per (user,
    product) is combined map-side before its shuffle, and the product table
    is a small dimension.
    """
    lo, hi = F.lit(first), F.lit(last)
    live = state.where((F.col("start_dt") <= hi)
                       & (F.col("sbsc_end_dt").isNull() | (F.col("sbsc_end_dt") >= lo)))
    top = (events.where(F.col("score").isNotNull() & F.col("feature_date").between(lo, hi))
           .groupBy("user_id", "prod_id").agg(F.max("score").alias("max_score")))
    units = (live.select("sbsc_id", "user_id", "prod_id", "sbsc_end_dt")
             .join(top, ["user_id", "prod_id"])
             .join(products.select("prod_id", "category"), "prod_id")
             .select("category", risk_level("max_score").alias("risk_level"),
                     arm_of(arm_bucket(F.col("user_id"), salt), treatment_pct).alias("arm"),
                     F.col("sbsc_end_dt").between(lo, hi).alias("churned")))
    is_t = F.col("arm") == "treatment"
    g = units.groupBy("category", "risk_level").agg(
        F.count_if(is_t).alias("treatment_subs"),
        F.count_if(is_t & F.col("churned")).alias("treatment_churned"),
        F.count_if(~is_t).alias("control_subs"),
        F.count_if(~is_t & F.col("churned")).alias("control_churned"))
    t_rate = F.when(F.col("treatment_subs") > 0,
                    F.col("treatment_churned") / F.col("treatment_subs"))
    c_rate = F.when(F.col("control_subs") > 0, F.col("control_churned") / F.col("control_subs"))
    return g.select("category", "risk_level", "treatment_subs", "treatment_churned",
                    t_rate.alias("treatment_churn_rate"), "control_subs", "control_churned",
                    c_rate.alias("control_churn_rate"), (c_rate - t_rate).alias("uplift"))


def payment_recovery(payments: DataFrame, days: int = 7) -> DataFrame:
    """Per product and fail code: failed payments, and those followed by a successful
    payment of the same user and product at or after the failure and within ``days`` days.

    Reuses the coupon-redemption plan: each failure is spread over the days its
    window touches and semi-joined on (user, product, day) with exact time
    bounds, so a failure is never paired with a whole payment history.
    """
    p = payments.withColumn("status", norm_status("status"))
    failed = dedupe(p.where(F.col("status") == "fail").select(
        F.col("payment_id").alias("id"), "user_id", "prod_id", "fail_code",
        F.col("paid_at").alias("created_at")), "payment_id")
    succ = dedupe(p.where(F.col("status") == "success").select(
        "payment_id", "user_id", "prod_id", "paid_at"), "payment_id")
    hit = redeemed_ids(failed, succ, ["user_id", "prod_id"], days).withColumn("_r", F.lit(1))
    g = failed.join(hit, "id", "left").groupBy("prod_id", "fail_code").agg(
        F.count("*").alias("failed"), F.count("_r").alias("recovered"))
    return g.withColumn("recovery_rate", F.col("recovered") / F.col("failed"))
