"""When subscriptions end: churn by tenure, and whether a score warned of each end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.scoring import DEFAULT_HIGH

PERIOD_DAYS = 30
OBSERVED = (dt.date(2026, 7, 1), dt.date(2026, 12, 31))
REVIEWED = (dt.date(2026, 8, 1), dt.date(2026, 12, 31))
CONTACTS = ("issued", "sent")


def churn_by_tenure(state: DataFrame, products: DataFrame, first: dt.date = OBSERVED[0], last: dt.date = OBSERVED[1],
                    days: int = PERIOD_DAYS) -> DataFrame:
    """A life table per billing cycle: at risk, ended, churn rate and survival for each period of tenure.

    A subscription is at risk in a period that lies whole between ``first`` and ``last``
    and at whose start it lives.  Those that began earlier enter at a later period.
    Products without an entry form a group of their own (NULL).
    """
    start, end = F.col("start_dt"), F.col("sbsc_end_dt")
    from_period = F.greatest(F.ceil(F.date_diff(F.lit(first), start) / days), F.lit(0))
    to_period = F.floor(F.date_diff(F.lit(last), start) / days) - 1
    lived = F.coalesce(F.ceil(F.date_diff(end, start) / days) - 1, to_period)
    bounds = (from_period.cast("int"), F.least(to_period, lived).cast("int"))
    periods = F.when(bounds[0] <= bounds[1], F.sequence(*bounds))
    risks = state.select("prod_id", "start_dt", "sbsc_end_dt", F.explode(periods).alias("period"))
    ended = end <= F.date_add(start, (F.col("period") + 1) * days)
    # Counted per product first, so that only a few rows meet the product table.
    counts = risks.groupBy("prod_id", "period").agg(F.count("*").alias("at_risk"), F.count_if(ended).alias("ended"))
    table = counts.join(products.select("prod_id", "billing_cycle"), "prod_id", "left").groupBy(
        "billing_cycle", "period").agg(F.sum("at_risk").alias("at_risk"), F.sum("ended").alias("ended"))
    so_far = Window.partitionBy("billing_cycle").orderBy("period")
    return (table.withColumn("churn_rate", F.col("ended") / F.col("at_risk"))
            .withColumn("survival", F.product(1 - F.col("churn_rate")).over(so_far)))


CHURN_BY_TENURE_SQL = """WITH st AS (
  SELECT * FROM subscriptions QUALIFY row_number() OVER (PARTITION BY sbsc_id ORDER BY updated_at DESC,
    (sbsc_end_dt IS NOT NULL) DESC, lower(trim(status)) DESC, status DESC) = 1),
p AS (
  SELECT billing_cycle, CAST(k AS INT) AS period, start_dt + 30 * CAST(k AS INT) AS a, sbsc_end_dt AS e
  FROM st LEFT JOIN products USING (prod_id), range(0, 2000) t(k)
  WHERE start_dt + 30 * CAST(k AS INT) BETWEEN DATE '2026-07-01' AND DATE '2026-12-01'
    AND (sbsc_end_dt IS NULL OR sbsc_end_dt > start_dt + 30 * CAST(k AS INT))),
c AS (SELECT billing_cycle, period, count(*) AS at_risk, count(*) FILTER (WHERE e <= a + 30) AS ended FROM p GROUP BY ALL)
SELECT c.*, ended / at_risk AS churn_rate,
  (SELECT product(1 - d.ended / d.at_risk) FROM c d
   WHERE d.billing_cycle IS NOT DISTINCT FROM c.billing_cycle AND d.period <= c.period) AS survival
FROM c"""


def churn_warning_review(state: DataFrame, events: DataFrame, actions: DataFrame, first: dt.date = REVIEWED[0],
                         last: dt.date = REVIEWED[1], days: int = 30, high_from: float = DEFAULT_HIGH) -> DataFrame:
    """For each subscription that ended between ``first`` and ``last``: the first high score and what followed.

    Scores count from its start and from 1 to ``days`` days before its end.  The
    outcome is 'unscored', 'missed' (no high score), 'contacted' (an offer was issued or
    sent after the warning and before the day of the end) or 'warned'.  Scores and
    actions are reduced to one row per user, product and day before they are joined.
    """
    key = ["user_id", "prod_id", "day"]
    high = F.when(F.col("score") >= high_from, F.col("scored_at"))
    scores = events.where(F.col("score").isNotNull()).groupBy("user_id", "prod_id", F.to_date("scored_at").alias("day")).agg(
        F.min(high).alias("warned_at"))
    contacts = actions.where(F.col("result").isin(*CONTACTS)).groupBy(
        "user_id", "prod_id", F.to_date("created_at").alias("day")).agg(F.max("created_at").alias("contacted_at"))
    end = F.col("sbsc_end_dt")
    ended = state.where(end.between(F.lit(first), F.lit(last))).select("sbsc_id", "user_id", "prod_id", "start_dt", "sbsc_end_dt")
    # A contact counts only from the day of a warning on, which lies in the same days as the scores.
    watched = ended.withColumn("day", F.explode(F.sequence(F.date_sub(end, days), F.date_sub(end, 1)))).where("day >= start_dt")
    seen = watched.join(scores.withColumn("scored", F.lit(True)), key, "left").join(contacts, key, "left").groupBy("sbsc_id").agg(
        F.bool_or("scored").alias("scored"), F.min("warned_at").alias("first_warning"), F.max("contacted_at").alias("last_contact"))
    warning = F.col("first_warning")
    outcome = (F.when(F.col("scored").isNull(), "unscored").when(warning.isNull(), "missed")
               .when(F.col("last_contact") >= warning, "contacted").otherwise("warned"))
    return ended.join(seen, "sbsc_id", "left").select(
        "sbsc_id", "user_id", "prod_id", "sbsc_end_dt", "first_warning",
        F.date_diff(end, F.to_date(warning)).alias("lead_days"), outcome.alias("outcome"))


CHURN_WARNING_REVIEW_SQL = """WITH st AS (
  SELECT * FROM subscriptions QUALIFY row_number() OVER (PARTITION BY sbsc_id ORDER BY updated_at DESC,
    (sbsc_end_dt IS NOT NULL) DESC, lower(trim(status)) DESC, status DESC) = 1),
w AS (
  SELECT sbsc_id, s.user_id, s.prod_id, sbsc_end_dt, count(e.id) AS n,
    min(scored_at) FILTER (WHERE score >= 0.70) AS first_warning
  FROM st s LEFT JOIN scored_events e ON e.user_id = s.user_id AND e.prod_id = s.prod_id AND score IS NOT NULL
    AND CAST(scored_at AT TIME ZONE 'UTC' AS DATE) >= start_dt
    AND sbsc_end_dt - CAST(scored_at AT TIME ZONE 'UTC' AS DATE) BETWEEN 1 AND 30
  WHERE sbsc_end_dt BETWEEN DATE '2026-08-01' AND DATE '2026-12-31' GROUP BY ALL)
SELECT sbsc_id, user_id, prod_id, sbsc_end_dt, first_warning,
  sbsc_end_dt - CAST(first_warning AT TIME ZONE 'UTC' AS DATE) AS lead_days,
  CASE WHEN n = 0 THEN 'unscored' WHEN first_warning IS NULL THEN 'missed'
    WHEN EXISTS (SELECT 1 FROM action_log a WHERE a.user_id = w.user_id AND a.prod_id = w.prod_id
      AND result IN ('issued', 'sent') AND created_at >= first_warning
      AND CAST(created_at AT TIME ZONE 'UTC' AS DATE) < sbsc_end_dt) THEN 'contacted' ELSE 'warned' END AS outcome
FROM w"""
