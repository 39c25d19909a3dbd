"""Jobs that append or publish: replays, overlapping runs, equal hashes, hidden keys."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from retentio.operators import pii
from retentio.plans import history, loads, prepare
from retentio.session import fresh_work_path
from retentio.sources.csv import parsed_score
from retentio.sources.snapshots import append_new, committed_versions, stored_rows
from tests.conftest import folder, rows_of


def test_equal_ids_lose_no_row(spark):
    path = fresh_work_path(spark, "log")
    rows = spark.createDataFrame([(1, 10), (2, 20), (2, 21)], "id long, related_event_id long")
    spark.createDataFrame([(1, 99)], rows.schema).write.parquet(path)
    assert append_new(spark, rows, path, ["related_event_id"]) == 3
    assert append_new(spark, rows, path, ["related_event_id"]) == 0
    table = spark.read.parquet(path).collect()
    assert len({r.id for r in table}) == 4 and {r.related_event_id for r in table} == {10, 20, 21, 99}
    assert stored_rows(spark.read.parquet(path), rows, ["related_event_id"]).count() == 3


def test_baseline_scores_are_appended_once(spark):
    base, path = folder("sf0.001"), fresh_work_path(spark, "scores")
    first = rows_of(loads.baseline_scored_events(spark, base, history_path=path))
    assert rows_of(loads.baseline_scored_events(spark, base, history_path=path)) == first
    assert spark.read.parquet(path).count() == len(first) > 0


def test_replayed_snapshots_change_nothing(spark):
    base, state, serving = folder("odd"), fresh_work_path(spark, "state"), fresh_work_path(spark, "serving")
    for job, root, table in ((prepare.subscription_state_merge, state, f"{state}/state"),
                             (history.latest_user_metrics, serving, serving)):
        first = rows_of(job(spark, base, root))
        assert rows_of(job(spark, base, root)) == first
        assert committed_versions(spark, table) == [1, 2]


def test_scores_of_any_length_are_judged(spark):
    wanted = {"1": 1, "1.000": 1, "0.5": 0.5, ".25": 0.25, "-0.0": 0, "007": None, "1.00000000001": None,
              "0." + "3" * 60: 0.33333, "9" * 35: None, "-0.1": None, ".": None, "": None, "n/a": None, None: None}
    found = spark.createDataFrame([(t,) for t in wanted], "t string").select("t", parsed_score(F.col("t")).alias("s"))
    assert {r.t: None if r.s is None else float(r.s) for r in found.collect()} == wanted


def test_plans_do_not_show_the_key(spark):
    key = b"made-up-key-for-this-test-only-!"
    subs = spark.read.parquet(f"{folder('sf0.001')}/subscribers.parquet")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        protected = pii.protect(subs, key)
        protected.explain("extended")
        pii.decrypt(protected, key).explain("extended")
    text = out.getvalue().lower()
    assert "aes" in text and key.hex() not in text and key.decode() not in text
