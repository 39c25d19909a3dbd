"""Jobs that build the training grain: state, spine, labels, features, sequences."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import features as feat
from retentio.operators import sequences as seq
from retentio.operators.recovery import RECOVERY_FEATURE, attach_recovery_feature
from retentio.operators.spine import (
    DEFAULT_FEATURE_DATES,
    DEFAULT_HORIZON,
    churn_label,
    churn_labels,
    label_dates,
    live_spine,
    time_split,
)
from retentio.operators.state import merge_state, state_as_of
from retentio.plans.oracles import LABELS
from retentio.session import fresh_work_path
from retentio.sources.snapshots import path_exists, stored, write_version
from retentio.sources.tables import Tables


def current_state(spark: SparkSession, base: str) -> DataFrame:
    return merge_state(Tables(spark, base).subscriptions)


def subscription_state_merge(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge a batch of changes into the current-state table under ``root``.

    Changes not seen before join the stored feed (``root``/changes); the state, with
    each subscription's number of distinct changes, becomes a new version of
    ``root``/state.  The order of batches does not matter and a replay changes
    nothing.  Without ``root``, new tables are begun.
    """
    root = root or fresh_work_path(spark, "subscription_state")
    feed, batch = f"{root}/changes", Tables(spark, base).subscriptions.distinct()
    if path_exists(spark, feed):
        batch = stored(batch.subtract(spark.read.parquet(feed).select(*batch.columns)), "new_changes")
    batch.write.mode("append").parquet(feed)
    state = merge_state(spark.read.parquet(feed), with_change_count=True)
    return spark.read.parquet(write_version(spark, state, f"{root}/state"))


def subscription_state_asof(spark: SparkSession, base: str,
                            as_of: dt.datetime = dt.datetime(2026, 10, 1)) -> DataFrame:
    """State of every subscription as known at ``as_of`` (UTC)."""
    return state_as_of(Tables(spark, base).subscriptions, as_of)


def live_subscription_spine(spark: SparkSession, base: str,
                            dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES) -> DataFrame:
    return live_spine(current_state(spark, base), dates)


def labels(spark: SparkSession, base: str, dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES,
           horizon: int = DEFAULT_HORIZON) -> DataFrame:
    return churn_labels(current_state(spark, base), dates, horizon)


def split_labels(spark: SparkSession, base: str,
                 dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES) -> DataFrame:
    return time_split(labels(spark, base, dates)).select("sbsc_id", "feature_date", "label", "split")


def _label_spine(spark, base, dates):
    return labels(spark, base, dates).select("sbsc_id", "feature_date", "user_id", "prod_id")


def payment_features(spark: SparkSession, base: str,
                     dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES) -> DataFrame:
    t = Tables(spark, base)
    out = feat.attach_payment_features(_label_spine(spark, base, dates), t.payments,
                                       label_dates(dates))
    return out.select("sbsc_id", "feature_date", *feat.PAYMENT_FEATURES)


def recovery_feature(spark: SparkSession, base: str,
                     dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES) -> DataFrame:
    """Failed payments of the last 30 days that no payment has made good by the feature date."""
    out = attach_recovery_feature(_label_spine(spark, base, dates), Tables(spark, base).payments, label_dates(dates))
    return out.select("sbsc_id", "feature_date", RECOVERY_FEATURE)


RECOVERY_FEATURE_SQL = f"""WITH {LABELS},
p AS (SELECT DISTINCT ON (payment_id) payment_id, user_id, prod_id, paid_at, lower(trim(status)) AS status FROM payments),
f AS (SELECT user_id, prod_id, paid_at, CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS d FROM p WHERE status = 'fail')
SELECT sbsc_id, feature_date, count(f.d) AS unrecovered_fail_cnt_30d
FROM lab LEFT JOIN f ON f.user_id = lab.user_id AND f.prod_id = lab.prod_id AND feature_date - d BETWEEN 0 AND 29
  AND NOT EXISTS (
    SELECT 1 FROM p WHERE p.status = 'success' AND p.user_id = f.user_id AND p.prod_id = f.prod_id
      AND p.paid_at > f.paid_at AND p.paid_at <= f.paid_at + INTERVAL 168 HOUR
      AND CAST(p.paid_at AT TIME ZONE 'UTC' AS DATE) <= feature_date)
GROUP BY ALL"""


def plan_change_features(spark: SparkSession, base: str,
                         dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES) -> DataFrame:
    t = Tables(spark, base)
    out = feat.attach_plan_features(_label_spine(spark, base, dates), t.plan_changes,
                                    label_dates(dates))
    return out.select("sbsc_id", "feature_date", *feat.PLAN_FEATURES)


def behavior_features(spark: SparkSession, base: str,
                      dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES) -> DataFrame:
    t = Tables(spark, base)
    out = feat.attach_behaviour_features(_label_spine(spark, base, dates), t.web_logs,
                                         label_dates(dates))
    return out.select("sbsc_id", "feature_date", *feat.BEHAVIOUR_FEATURES)


def feature_table(spark: SparkSession, base: str,
                  dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES) -> DataFrame:
    t = Tables(spark, base)
    return feat.feature_table(current_state(spark, base), t.payments, t.plan_changes,
                              t.web_logs, label_dates(dates), churn_label())


def daily_activity(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return seq.daily_activity(current_state(spark, base), t.payments, t.web_logs)


def build_sequences(spark: SparkSession, base: str,
                    dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES,
                    steps: int = seq.DEFAULT_STEPS) -> DataFrame:
    t = Tables(spark, base)
    return seq.build_sequences(churn_label(), current_state(spark, base), t.payments, t.web_logs,
                               label_dates(dates), steps)
