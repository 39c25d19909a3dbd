"""Coupons triggered by cancel-page visits do not depend on how the visits arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retentio.session import fresh_work_path
from retentio.streaming import jobs as S
from tests.conftest import duck, folder

#: Who is to get a coupon in which month.
COUPON_MONTHS_SQL = """WITH v AS (
  SELECT DISTINCT log_id, lower(user_id) AS u, event_ts, CAST(date_trunc('month', event_ts AT TIME ZONE 'UTC') AS DATE) AS month
  FROM web_logs WHERE user_id IS NOT NULL
    AND regexp_replace(regexp_extract(lower(page), '^[^?]*'), '(.)/+$', '\\1') = '/subscription/cancel'),
s AS (SELECT lower(user_id) AS u, prod_id, scored_at, id, score FROM scored_events WHERE score IS NOT NULL),
q AS (SELECT v.u, v.month, arg_max(s.score, (s.scored_at, s.id)) AS score
  FROM v JOIN s ON s.u = v.u AND s.scored_at <= v.event_ts GROUP BY v.u, v.month, v.log_id, s.prod_id)
SELECT DISTINCT u, month FROM q WHERE score >= 0.70 AND NOT EXISTS (
  SELECT 1 FROM action_log a WHERE lower(a.user_id) = q.u AND action_type = 'coupon' AND result = 'issued'
    AND CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) = q.month)"""


def run(spark, base, parts):
    """Coupons after the parts of the log arrive one by one, the job stopping after each."""
    tables = {t: spark.read.parquet(f"{base}/{t}.parquet") for t in ("web_logs", "scored_events", "action_log")}
    landing, log, progress = (fresh_work_path(spark, n) for n in ("landing", "log", "progress"))
    tables["action_log"].write.parquet(log)
    for part in parts:
        tables["web_logs"].where(part).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(tables["web_logs"].schema).parquet(landing)
        S.run_to_end(S.coupon_trigger_stream(stream, tables["scored_events"], log, progress))
    new = spark.read.parquet(log)
    assert new.count() == tables["action_log"].count() + S.triggered_coupons(new).count()
    return S.triggered_coupons(new).collect()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_shuffled_late_and_repeated_rows_change_no_month(spark, name):
    base = folder(name)
    want = sorted(duck(base).sql(COUPON_MONTHS_SQL).fetchall())
    late_first = ["event_ts >= '2026-11-01'", "event_ts < '2026-09-15'", "event_ts < '2026-11-01'"]  # one part twice
    shuffled = ["log_id % 3 = 2", "log_id % 3 = 0", "true"]
    for parts in (["true"], late_first, shuffled):
        found = run(spark, base, parts)
        assert want and sorted((r.user_id, r.month) for r in found) == want
        assert all(r.score >= 0.7 for r in found)


def test_a_batch_reads_only_its_own_partitions(spark):
    history = S.by_user(spark.range(500).select(F.col("id").cast("string").alias("user_id")), "user_id", "history")
    rows = history.where("user_id = '7'")
    plan = S.touched_rows(history, rows, "bucket")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
