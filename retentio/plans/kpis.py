"""Business KPI and experiment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import behaviour as B
from retentio.operators import experiments as X
from retentio.operators import lifetimes
from retentio.operators.search_terms import missed_terms
from retentio.operators.state import merge_state
from retentio.sources.tables import Tables


def ab_assign(spark: SparkSession, base: str, salt: str = X.DEFAULT_SALT) -> DataFrame:
    return X.ab_assign(Tables(spark, base).subscribers, salt)


def campaign_kpis(spark: SparkSession, base: str, salt: str = X.DEFAULT_SALT) -> DataFrame:
    t = Tables(spark, base)
    arms = X.ab_assign(t.subscribers, salt)
    return X.campaign_kpis(arms, merge_state(t.subscriptions), t.scored_events, t.action_log,
                           t.payments)


def coupon_uplift_by_segment(spark: SparkSession, base: str,
                             salt: str = X.DEFAULT_SALT) -> DataFrame:
    """Treatment minus control churn per product category and risk level, to show
    where the retention rules pay off."""
    t = Tables(spark, base)
    return X.churn_uplift_by_segment(merge_state(t.subscriptions), t.scored_events, t.products,
                                     salt)


def payment_recovery(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """How often a failed payment is followed by a successful one within ``days``
    days, per product and fail code, to tune retry and reminder timing."""
    return X.payment_recovery(Tables(spark, base).payments, days)


def churn_rate_monthly(spark: SparkSession, base: str) -> DataFrame:
    return X.churn_rate_monthly(merge_state(Tables(spark, base).subscriptions))


def coupon_redemption(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return X.coupon_redemption(t.action_log, t.payments)


def send_volume_monthly(spark: SparkSession, base: str) -> DataFrame:
    return X.send_volume_monthly(Tables(spark, base).action_log)


def daily_active_users_approx(spark: SparkSession, base: str) -> DataFrame:
    return X.daily_active_users_approx(Tables(spark, base).web_logs)


def late_arrival_corrections(spark: SparkSession, base: str) -> DataFrame:
    return B.late_arrival_corrections(Tables(spark, base).web_logs)


def behaviour_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return B.behaviour_daily_totals(Tables(spark, base).web_logs)


def churn_by_tenure(spark: SparkSession, base: str) -> DataFrame:
    """Churn and survival per 30 days of tenure and billing cycle, to time offers."""
    t = Tables(spark, base)
    return lifetimes.churn_by_tenure(merge_state(t.subscriptions), t.products)


def churn_warning_review(spark: SparkSession, base: str) -> DataFrame:
    """For every subscription that ended: whether a high score warned, how early, and who was contacted."""
    t = Tables(spark, base)
    return lifetimes.churn_warning_review(merge_state(t.subscriptions), t.scored_events, t.action_log)


def missed_cancel_terms(spark: SparkSession, base: str) -> DataFrame:
    """Search words that precede subscription ends but that the cancel keywords miss."""
    t = Tables(spark, base)
    return missed_terms(t.web_logs, merge_state(t.subscriptions))
