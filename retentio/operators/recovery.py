"""Failed payments that no later payment made good, as a billing feature.

Each failure looks forward to the next success of the same user and product.  Within its
own day that is a window over the day's payments; over the days after, each day's first
success is spread back over the days it can recover.  No failure is paired with a payment
history, and a busy user-product is split by day.  Rows spread over days outgrow the size that
Spark expects of them, so their joins are merge joins and never broadcasts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators.clean import dedupe, payments_typed
from retentio.operators.features import explode_to_dates

RECOVERY_DAYS = 7
RECOVERY_WINDOW = 30
RECOVERY_FEATURE = f"unrecovered_fail_cnt_{RECOVERY_WINDOW}d"
_KEY = ["user_id", "prod_id", "pay_date"]


def next_successes(payments: DataFrame, days: int = RECOVERY_DAYS) -> DataFrame:
    """Each failed payment with ``recovered_at``: the first success after it, at most ``days`` x 24 hours later."""
    p = payments_typed(payments).where(F.col("status").isin("success", "fail"))
    p = dedupe(p.select("payment_id", "user_id", "prod_id", "pay_date", "status", "paid_at"), "payment_id")
    success = F.when(F.col("status") == "success", F.col("paid_at"))
    later = (Window.partitionBy(*_KEY).orderBy(F.unix_micros("paid_at"))
             .rangeBetween(1, Window.unboundedFollowing))
    failed = p.withColumn("same_day", F.min(success).over(later)).where(F.col("status") == "fail")
    firsts = p.where(F.col("status") == "success").groupBy(*_KEY).agg(F.min("paid_at").alias("first"))
    before = F.sequence(F.date_sub("pay_date", days), F.date_sub("pay_date", 1))
    ahead = firsts.withColumn("pay_date", F.explode(before)).groupBy(*_KEY).agg(F.min("first").alias("next_day"))
    found = F.coalesce("same_day", "next_day")
    in_time = F.unix_micros(found) - F.unix_micros("paid_at") <= days * 86_400_000_000
    return failed.join(ahead.hint("merge"), _KEY, "left").select("payment_id", *_KEY, "paid_at", F.when(in_time, found).alias("recovered_at"))


def attach_recovery_feature(spine: DataFrame, payments: DataFrame, dates: Sequence[dt.date],
                            window: int = RECOVERY_WINDOW) -> DataFrame:
    """Add the number of failures in the ``window`` days up to each feature date that no success up to it recovered."""
    daily = next_successes(payments).groupBy(*_KEY, F.to_date("recovered_at").alias("recovered_on")).agg(
        F.count("*").alias("n"))
    open_ = explode_to_dates(daily, "pay_date", dates, window).where(
        F.col("recovered_on").isNull() | (F.col("recovered_on") > F.col("feature_date")))
    counts = open_.groupBy("user_id", "prod_id", "feature_date").agg(F.sum("n").alias(RECOVERY_FEATURE))
    return spine.join(counts.hint("merge"), ["user_id", "prod_id", "feature_date"], "left").withColumn(
        RECOVERY_FEATURE, F.coalesce(RECOVERY_FEATURE, F.lit(0)))
