"""Calibration, the preview of rule changes and the erasure of users."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retentio.operators.calibration import pooled_rates
from retentio.plans import history, loads
from retentio.session import fresh_work_path
from retentio.sources.tables import read_table
from tests.conftest import folder, rows_of


def test_calibration_is_the_closest_rising_function():
    rng = random.Random(4)
    for _ in range(200):
        cells = [(s, n := rng.randrange(1, 6), rng.randrange(n + 1)) for s in range(rng.randrange(1, 12))]
        got = pooled_rates(pd.DataFrame(cells, columns=["score", "n", "ended"]).sample(frac=1, random_state=1))

        def share(a, b):
            return sum(c[2] for c in cells[a:b + 1]) / sum(c[1] for c in cells[a:b + 1])

        size = range(len(cells))
        want = [max(min(share(a, b) for b in size if b >= i) for a in size if a <= i) for i in size]
        assert got["calibrated"].tolist() == pytest.approx(want, abs=1e-12)


def test_calibrated_probabilities_add_up(spark):
    rows = history.score_calibration(spark, folder("sf0.01")).toPandas()
    for _, version in rows.groupby("model_version"):
        assert (version["n"] * version["calibrated"]).sum() == pytest.approx(version["ended"].sum())
        assert version.sort_values("score")["calibrated"].is_monotonic_increasing


def test_erased_users_leave_only_a_history_under_new_ids(spark):
    base, root = folder("odd"), fresh_work_path(spark, "erased")
    report = {r.table_name: r for r in loads.personal_data_erasure(spark, base, key=b"k" * 32, root=root).collect()}
    assert len(report) == 9 and report["subscriptions"].n_replaced > 0 and report["web_logs"].n_deleted > 0
    for name, r in report.items():
        before, after = read_table(spark, base, name), read_table(spark, root, name)
        assert r.n_left == after.count() == before.count() - r.n_deleted
        if r.n_replaced:
            others = [c for c in before.columns if c != "user_id"]
            assert rows_of(after.select(others)) == rows_of(before.select(others))
            assert after.exceptAll(before).count() == r.n_replaced
    again = loads.personal_data_erasure(spark, root, read_table(spark, base, "subscriptions").where(
        F.lower(F.trim("user_id")).isin([r[0] for r in read_table(spark, base, "subscriptions").select(F.lower(F.trim("user_id")))
                                         .subtract(read_table(spark, root, "subscriptions").select(F.lower(F.trim("user_id")))).collect()])))
    assert all(r.n_deleted == r.n_replaced == 0 for r in again.collect())


def test_a_stopped_erasure_goes_on_with_the_same_ids(spark):
    base, roots = folder("sf0.001"), [fresh_work_path(spark, "erased") for _ in range(2)]
    for root in roots:
        loads.personal_data_erasure(spark, base, key=b"s" * 32, root=root)
    names = ["payments", "scored_events"]
    for name in names:
        assert rows_of(read_table(spark, roots[0], name)) == rows_of(read_table(spark, roots[1], name))
    new = [read_table(spark, roots[0], n).select("user_id").subtract(read_table(spark, base, n).select("user_id")) for n in names]
    assert new[0].count() and all(len(r[0]) == 36 and r[0][14] == "4" for r in new[0].collect())
