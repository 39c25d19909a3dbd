"""Search words that precede subscription ends but are on no keyword list."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.text import CANCEL_KEYWORDS, nfc, page_path
from retentio.operators.clean import SEARCH_PAGE

LAST_DAY = dt.date(2026, 12, 24)


def missed_terms(logs: DataFrame, state: DataFrame, keywords: Sequence[str] = CANCEL_KEYWORDS,
                 last: dt.date = LAST_DAY, days: int = 7) -> DataFrame:
    """Per word of searches without a keyword: how often a subscription ended within ``days`` days.

    An occasion is a user, a day on which the user had a live subscription, and a word
    searched that day.  ``lift`` compares a word's end rate with that of all days with
    such a search (NULL if none ended).
    """
    searches = logs.where(F.col("user_id").isNotNull() & (page_path("page") == SEARCH_PAGE) & F.col("search_query").isNotNull()
                          & (F.to_date("event_ts") <= F.lit(last)))
    query = F.lower("query")
    missed = ~F.exists(F.array(*(F.lit(k) for k in keywords)), lambda k: F.contains(query, k))
    words = (searches.select(F.lower("user_id").alias("user_key"), F.to_date("event_ts").alias("day"),
                             nfc("search_query").alias("query")).where(missed)
             .select("user_key", "day", F.explode(F.split(query, r"(?U)\s+")).alias("word")).where("word <> ''").distinct())
    ends = F.date_diff("sbsc_end_dt", "day")
    lives = state.select(F.lower("user_id").alias("user_key"), "start_dt", "sbsc_end_dt")
    # One row per user and day, so a word searched often meets no subscription twice.
    days_seen = (words.select("user_key", "day").distinct().join(lives, "user_key")
                 .where((F.col("start_dt") <= F.col("day")) & (F.col("sbsc_end_dt").isNull() | (ends > 0)))
                 .groupBy("user_key", "day").agg(F.bool_or(F.coalesce(ends <= days, F.lit(False))).alias("ended")))
    base = days_seen.agg(F.count_if("ended") / F.nullif(F.count("*"), F.lit(0))).scalar()
    found = words.join(days_seen, ["user_key", "day"]).groupBy("word").agg(
        F.count("*").alias("occasions"), F.count_if("ended").alias("ended"))
    rate = F.col("ended") / F.col("occasions")
    return found.withColumn("end_rate", rate).withColumn("lift", F.try_divide("end_rate", base))


MISSED_TERMS_SQL = r"""WITH st AS (
  SELECT * FROM subscriptions QUALIFY row_number() OVER (PARTITION BY sbsc_id ORDER BY updated_at DESC,
    (sbsc_end_dt IS NOT NULL) DESC, lower(trim(status)) DESC, status DESC) = 1),
s AS (
  SELECT lower(user_id) AS u, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS d, lower(nfc_normalize(search_query)) AS q
  FROM web_logs WHERE user_id IS NOT NULL
    AND regexp_replace(regexp_extract(lower(page), '^[^?]*'), '(.)/+$', '\1') = '/search'),
w AS (SELECT DISTINCT u, d, unnest(regexp_split_to_array(q, '\s+')) AS word FROM s
  WHERE q NOT LIKE '%cancel%' AND q NOT LIKE '%해지%' AND d <= DATE '2026-12-24'),
o AS (
  SELECT u, d, word, bool_or(coalesce(sbsc_end_dt - d <= 7, false)) AS ended FROM w JOIN st ON lower(user_id) = u
  WHERE word <> '' AND start_dt <= d AND (sbsc_end_dt IS NULL OR sbsc_end_dt > d) GROUP BY ALL),
b AS (SELECT avg(CAST(ended AS INT)) AS base FROM (SELECT DISTINCT u, d, ended FROM o))
SELECT word, count(*) AS occasions, count(*) FILTER (WHERE ended) AS ended, avg(CAST(ended AS INT)) AS end_rate,
  avg(CAST(ended AS INT)) / nullif(any_value(base), 0) AS lift
FROM o, b GROUP BY word"""
