"""Worked examples and properties of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio.operators import lstm, metrics, pii
from retentio.operators.experiments import payment_recovery
from retentio.operators.features import explode_to_dates
from retentio.operators.scores import (
    score_drift,
    serve_requests,
    upsert_user_metrics,
    user_metrics,
)
from retentio.operators.spine import churn_labels, time_split
from retentio.operators.state import merge_state, upsert_state
from retentio.sources.csv import csv_append, read_headed_csv
from retentio.sources.ingest import merge_partitions
from retentio.sources.tables import Tables
from tests.conftest import folder

D = dt.date


# ----------------------------------------------------------------------------- metrics

TIES = [(0, 1, 0.9), (1, 0, 0.8), (2, 1, 0.8), (3, 1, 0.6), (4, 0, 0.6), (5, 0, 0.4),
        (6, 1, 0.3), (7, 0, 0.1)]


@pytest.fixture
def ties(spark):
    return spark.createDataFrame([("m", i, y, s) for i, y, s in TIES],
                                 "g string, id long, label int, score double")


def test_roc_and_pr_auc_with_ties(ties):
    r = metrics.curve_sums(ties, ["g"]).first()
    assert r["roc_auc"] == pytest.approx(0.6875, abs=1e-12)
    assert r["pr_auc"] == pytest.approx(0.7095238095, abs=1e-9)


def test_clustered_scores_fill_buckets_evenly(spark):
    df = spark.range(4000).select(F.lit("m").alias("g"), (0.3 + F.rand(1) / 1e5).alias("score"), (F.rand(2) < 0.3).cast("int").alias("label"))
    df = df.union(df.limit(500)).checkpoint()
    edges = metrics.score_edges(df, buckets=16)
    sizes = np.histogram([r.score for r in df.collect()], [-np.inf, *edges, np.inf])[0]
    assert len(sizes) == 16 and sizes.max() < 2 * 4500 / 16
    plain, even = (metrics.curve_sums(df, ["g"], edges=e).first() for e in (None, edges))
    assert tuple(plain)[:4] == tuple(even)[:4] and tuple(plain)[4:] == pytest.approx(tuple(even)[4:], abs=1e-12)


def test_roc_auc_equals_pair_count(spark):
    rng = np.random.default_rng(3)
    rows = [("a", i, int(rng.random() < 0.3), float(round(rng.random(), 2))) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id long, label int, score double")
    pos = [s for _, _, y, s in rows if y == 1]
    neg = [s for _, _, y, s in rows if y == 0]
    pairs = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    got = metrics.curve_sums(df, ["g"], buckets=7).first()["roc_auc"]
    assert got == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)


def test_log_loss(ties):
    assert metrics.log_loss(ties, ["g"]).first()["log_loss"] == pytest.approx(0.6481521598,
                                                                              abs=1e-9)


@pytest.mark.parametrize("k,want", [(1, 1.0), (2, 1.0), (3, 2 / 3), (4, 0.5), (5, 0.6), (20, 0.5)])
def test_precision_at_k_ties_to_larger_id(ties, k, want):
    assert metrics.precision_at_k(ties, ["g"], k).first()["precision_at_k"] == pytest.approx(want)


def test_missing_class_gives_null(spark):
    df = spark.createDataFrame([("g", 1, 0, 0.5), ("g", 2, 0, 0.7)],
                               "g string, id long, label int, score double")
    r = metrics.curve_sums(df, ["g"]).first()
    assert r["roc_auc"] is None and r["pr_auc"] is None


def test_binned_auc_within_bound(spark):
    rng = np.random.default_rng(5)
    rows = [("v", i, int(rng.random() < 0.4), float(rng.random())) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, id long, label int, score double")
    exact = metrics.curve_sums(df, ["g"]).first()["roc_auc"]
    approx = metrics.binned_roc_auc(df, ["g"]).first()["roc_auc"]
    pos = [s for *_, y, s in rows if y == 1]
    neg = [s for *_, y, s in rows if y == 0]
    same = sum(int(p / 0.001) == int(n / 0.001) for p in pos for n in neg)
    assert abs(exact - approx) <= 0.5 * same / (len(pos) * len(neg)) + 1e-12


# ----------------------------------------------------------------------------- LSTM

def _tiny_weights():
    w = {n: np.zeros(s) for n, s in lstm.shapes(1, 1).items()}
    vals = dict(Wf=0.5, Uf=0.1, bf=0.2, Wi=-0.4, Ui=0.2, bi=0, Wo=0.3, Uo=0.4, bo=0, Wc=0.8,
                Uc=-0.3, bc=0, Wy=1.5, by=0.1)
    for k, v in vals.items():
        w[k] = np.full(w[k].shape, float(v))
    return w


def _tiny_seqs(spark):
    return spark.createDataFrame([(1, [[1.0], [-1.0]], 1), (2, [[0.5], [2.0], [0.0]], 0),
                                  (3, [[0.0]], 1)], "id long, seq array<array<double>>, label int")


def test_lstm_worked_example(spark):
    got = {r["id"]: r["p_lstm"] for r in lstm.score(_tiny_seqs(spark), _tiny_weights()).collect()}
    assert got[1] == pytest.approx(0.4765203148, abs=1e-9)
    assert got[2] == pytest.approx(0.5623921045, abs=1e-9)
    assert got[3] == pytest.approx(0.5249791875, abs=1e-9)


def test_lstm_gradient_matches_finite_differences(spark):
    n, loss, g = lstm.gradient(_tiny_seqs(spark), _tiny_weights())
    assert n == 3
    assert loss == pytest.approx(0.7373578562, abs=1e-9)
    assert g["by"][0] == pytest.approx(-0.14536946, abs=1e-8)
    assert g["Wy"][0, 0] == pytest.approx(0.04142226, abs=1e-8)
    assert g["Wc"][0, 0] == pytest.approx(0.04353045, abs=1e-8)


def test_empty_sequence_scores_sigmoid_of_bias(spark):
    df = spark.createDataFrame([(1, [], 0)], "id long, seq array<array<double>>, label int")
    p = lstm.score(df, _tiny_weights()).first()["p_lstm"]
    assert p == pytest.approx(1 / (1 + np.exp(-0.1)))


def test_lstm_training_is_partition_invariant(spark):
    rng = np.random.default_rng(11)
    rows = [(i, rng.normal(size=(5, 3)).round(3).tolist(), int(rng.random() < 0.5))
            for i in range(60)]
    df = spark.createDataFrame(rows, "id long, seq array<array<double>>, label int")
    w0 = lstm.init_weights(4, 3, seed=0)
    a, la = lstm.train(df.repartition(1), w0, epochs=3, lr=0.1)
    b, lb = lstm.train(df.repartition(7), w0, epochs=3, lr=0.1)
    assert la == pytest.approx(lb, abs=1e-12)
    for k in lstm.ORDER:
        np.testing.assert_allclose(a[k], b[k], atol=1e-12)


# ----------------------------------------------------------------------------- dates

def test_label_and_window_edges(spark):
    F_ = D(2024, 3, 31)
    subs = spark.createDataFrame(
        [(i, "u", "p", D(2024, 1, 1), end) for i, end in
         enumerate([D(2024, 4, 1), D(2024, 4, 7), D(2024, 4, 8), None, D(2024, 3, 31)])],
        "sbsc_id long, user_id string, prod_id string, start_dt date, sbsc_end_dt date")
    lab = {r["sbsc_id"]: r["label"] for r in
           churn_labels(subs, [F_], 7, D(2024, 12, 31)).collect()}
    assert lab == {0: 1, 1: 1, 2: 0, 3: 0}
    days = [D(2024, 3, 31), D(2024, 3, 18), D(2024, 3, 17), D(2024, 3, 2), D(2024, 3, 1),
            D(2024, 4, 1)]
    daily = spark.createDataFrame([(d,) for d in days], "day date")
    ex = explode_to_dates(daily, "day", [F_], 30).collect()
    lags = {r["day"]: r["lag_days"] for r in ex}
    assert {d for d, lag in lags.items() if lag < 14} == {D(2024, 3, 31), D(2024, 3, 18)}
    assert set(lags) == {D(2024, 3, 31), D(2024, 3, 18), D(2024, 3, 17), D(2024, 3, 2)}


def test_time_split_has_no_leakage(spark):
    rows = [(1, d, 0) for d in [D(2026, 10, 14), D(2026, 10, 21), D(2026, 10, 28),
                               D(2026, 11, 18), D(2026, 11, 25)]]
    df = spark.createDataFrame(rows, "sbsc_id long, feature_date date, label int")
    got = {r["feature_date"]: r["split"] for r in time_split(df).collect()}
    assert got == {D(2026, 10, 14): "train", D(2026, 10, 28): "validation",
                   D(2026, 11, 25): "test"}


# ----------------------------------------------------------------------------- state

STATE_SCHEMA = ("sbsc_id long, user_id string, prod_id string, status string, start_dt date, "
                "sbsc_end_dt date, channel string, updated_at timestamp")


def test_state_merge_is_order_and_batch_independent(spark):
    t = dt.datetime
    rows = [(1, "u", "p", "Active ", D(2026, 1, 1), None, "web", t(2026, 7, 1)),
            (1, "u", "p", "cancelled", D(2026, 1, 1), D(2026, 9, 1), "web", t(2026, 8, 1)),
            (1, "u", "p", "active", D(2026, 1, 1), None, "web", t(2026, 8, 1)),
            (1, "u", "p", "active", D(2026, 1, 1), None, "web", t(2026, 8, 5)),
            (2, "v", "p", "PAUSED", D(2026, 2, 1), None, "app", t(2026, 7, 3)),
            (2, "v", "p", "PAUSED", D(2026, 2, 1), None, "app", t(2026, 7, 3))]
    df = spark.createDataFrame(rows, STATE_SCHEMA)
    full = {r["sbsc_id"]: r for r in merge_state(df, with_change_count=True).collect()}
    assert full[1]["status"] == "active" and full[1]["sbsc_end_dt"] is None
    assert full[1]["n_changes"] == 4 and full[2]["n_changes"] == 1
    prefix = spark.createDataFrame(rows[3:], STATE_SCHEMA)
    rest = spark.createDataFrame(rows[:3], STATE_SCHEMA)
    step = upsert_state(merge_state(prefix), rest)
    again = upsert_state(step, rest)
    def key(r):
        return (r["sbsc_id"], r["status"], r["sbsc_end_dt"], r["updated_at"])

    assert sorted(map(key, again.collect())) == sorted(map(key, merge_state(df).collect()))


# ----------------------------------------------------------------------------- scores

EVENT_SCHEMA = ("id long, user_id string, prod_id string, event_type string, feature_date date, "
                "score decimal(5,4), threshold decimal(5,4), model_version string, "
                "explanation string, scored_at timestamp")


def test_user_metrics_upsert_is_order_free(spark):
    from decimal import Decimal as Dec
    t = dt.datetime
    rows = [(1, "u", "p", "daily_batch", D(2026, 9, 1), Dec("0.5"), Dec("0.7"), "v1", None,
             t(2026, 9, 2)),
            (2, "u", "p", "daily_batch", D(2026, 9, 2), Dec("0.8"), Dec("0.7"), "v1", None,
             t(2026, 9, 3)),
            (3, "u", "p", "daily_batch", D(2026, 9, 2), Dec("0.2"), Dec("0.7"), "v1", None,
             t(2026, 9, 3)),
            (4, "u", "q", "api_request", D(2026, 9, 1), None, Dec("0.7"), "v1", None,
             t(2026, 9, 2))]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    whole = user_metrics(ev).collect()
    assert [(r["user_id"], r["prod_id"], float(r["score"]), r["risk_level"]) for r in whole] == \
        [("u", "p", 0.2, "low")]
    first = user_metrics(spark.createDataFrame(rows[2:], EVENT_SCHEMA))
    later = upsert_user_metrics(first, spark.createDataFrame(rows[:2], EVENT_SCHEMA))
    replay = upsert_user_metrics(later, spark.createDataFrame(rows[:2], EVENT_SCHEMA))
    assert [r["id"] for r in replay.collect()] == [3]


# ----------------------------------------------------------------------------- messages


def test_pii_round_trip_and_tamper(spark):
    # Made-up personal data for the test.
    subs = spark.createDataFrame(
        [("u1", "Kiḿ", " A@X.COM ", "010", D(1990, 1, 2), "KR", dt.datetime(2026, 1, 1), True),
         ("u2", None, None, None, None, None, dt.datetime(2026, 1, 1), None)],
        "user_id string, full_name string, email string, phone string, birth_date date, "
        "country string, signup_at timestamp, marketing_opt_in boolean")
    key = os.urandom(32)
    prot = pii.protect(subs, key).persist()
    assert pii.round_trip_failures(subs, prot, key).count() == 0
    back = {r["user_id"]: r for r in pii.decrypt(prot, key).collect()}
    assert back["u1"]["email"] == "a@x.com" and back["u1"]["birth_date"] == "1990-01-02"
    assert back["u2"]["full_name"] is None
    bad = prot.where("user_id = 'u1'").select(
        F.try_aes_decrypt(F.concat(F.lit(b"\x01"), F.expr("substring(email_enc, 2)")),
                          F.lit(bytearray(key)), F.lit("GCM")).alias("x")).first()["x"]
    assert bad is None


# ----------------------------------------------------------------------------- CSV

def test_csv_edges(spark, tmp_path):
    path = tmp_path / "m.csv"
    path.write_text('a,b,c\n1,,3\n\n4,5\n6,7,8,9\n"x ""q""","l1\nl2", z\n', encoding="utf-8")
    df = read_headed_csv(spark, str(path), ["a", "b", "c"], multi_line=True)
    rows = {r["a"]: r for r in df.collect()}
    assert rows["1"]["b"] is None and rows["1"]["_corrupt_record"] is None
    assert rows["4"]["c"] is None and rows["4"]["_corrupt_record"] is not None
    assert rows["6"]["c"] == "8" and rows["6"]["_corrupt_record"] is not None
    assert rows['x "q"']["b"] == "l1\nl2" and rows['x "q"']["c"] == " z"
    assert len(rows) == 4


# ----------------------------------------------------------------------------- partitioned upsert

def test_merge_partitions_upserts_touched_dates_only(spark, tmp_path):
    path = str(tmp_path / "t")
    d1, d2, d3 = dt.date(2026, 7, 1), dt.date(2026, 7, 2), dt.date(2026, 7, 3)
    first = spark.createDataFrame(
        [("a", d1, 1), ("a", d1, 1), ("b", d2, 2), ("c", d2, 3)], "k string, d date, v int")
    merge_partitions(spark, first, path, "d", "k")
    later = spark.createDataFrame(
        [("c", d2, 3), ("e", d2, 5), ("f", d3, 6), ("f", d3, 6)], "k string, d date, v int")
    merge_partitions(spark, later, path, "d", "k")
    got = sorted((r["k"], r["d"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [("a", d1, 1), ("b", d2, 2), ("c", d2, 3), ("e", d2, 5), ("f", d3, 6)]


def test_csv_append_aligns_hooks_and_skips_empty(spark, tmp_path):
    table = str(tmp_path / "table")
    first = tmp_path / "a.csv"
    first.write_text("user_id,score\nu1,0.5\nu2,\n", encoding="utf-8")
    assert csv_append(spark, str(first), table) == 2
    later = tmp_path / "b.csv"
    later.write_text("extra,score,user_id\nx,0.9,U3\n", encoding="utf-8")
    def lower_user(df):
        return df.withColumn("user_id", F.lower("user_id"))

    assert csv_append(spark, str(later), table, transform=lower_user) == 1
    empty = tmp_path / "c.csv"
    empty.write_text("user_id,score\n", encoding="utf-8")
    assert csv_append(spark, str(empty), table) == 0
    short = tmp_path / "d.csv"
    short.write_text("user_id\nu4\n", encoding="utf-8")
    with pytest.raises(ValueError):
        csv_append(spark, str(short), table)
    back = spark.read.parquet(table)
    assert back.columns == ["user_id", "score"]
    assert sorted((r["user_id"], r["score"]) for r in back.collect()) == [
        ("u1", "0.5"), ("u2", None), ("u3", "0.9")]


# ----------------------------------------------------------------------------- as-of serving

def test_serving_is_the_same_for_day_and_hour_buckets(spark):
    t = Tables(spark, folder("odd"))
    by_day = serve_requests(t.score_requests, t.scored_events, "day")
    by_hour = serve_requests(t.score_requests, t.scored_events, "hour")
    assert by_day.count() > 0
    assert by_day.exceptAll(by_hour).isEmpty() and by_hour.exceptAll(by_day).isEmpty()


# ----------------------------------------------------------------------------- payment recovery

def test_payment_recovery_window_edges(spark):
    # Made-up payments: each failure tests one edge of the 7-day recovery window.
    t0 = dt.datetime(2026, 8, 1, 12, 0, 0)
    rows = [
        (1, "u1", "p1", t0, "fail", "EXPIRED"),
        (2, "u1", "p1", t0, " Success ", None),                          # same instant: counts
        (3, "u2", "p1", t0, "fail", "EXPIRED"),
        (4, "u2", "p1", t0 + dt.timedelta(days=7), "success", None),     # exactly 7 days: counts
        (5, "u3", "p1", t0, "fail", "TIMEOUT"),
        (6, "u3", "p1", t0 + dt.timedelta(days=7, seconds=1), "success", None),  # too late
        (7, "u4", "p1", t0, "fail", "TIMEOUT"),
        (7, "u4", "p1", t0, "fail", "TIMEOUT"),                          # copy of the same id
        (8, "u4", "p2", t0 + dt.timedelta(hours=1), "success", None),    # other product
        (9, "u5", "p1", t0, "fail", None),
        (10, "u5", "p1", t0 - dt.timedelta(seconds=1), "success", None),  # before the failure
    ]
    pay = spark.createDataFrame(rows, "payment_id long, user_id string, prod_id string, "
                                      "paid_at timestamp, status string, fail_code string")
    got = {(r["prod_id"], r["fail_code"]): (r["failed"], r["recovered"])
           for r in payment_recovery(pay).collect()}
    assert got == {("p1", "EXPIRED"): (2, 2), ("p1", "TIMEOUT"): (2, 0), ("p1", None): (1, 0)}


# ----------------------------------------------------------------------------- score drift

def test_score_drift_matches_direct_formula(spark):
    # Made-up score history: version v scores in July (its reference month) and August.
    rows = []
    july = [0.0, 0.05, 0.15, 0.15, 0.55, 1.0]
    august = [0.95, 0.95, 1.0, 0.05]
    for i, s in enumerate(july):
        rows.append((i, f"u{i}", "p", D(2026, 7, 6), s, "v"))
    for i, s in enumerate(august):
        rows.append((100 + i, f"w{i}", "p", D(2026, 8, 3), s, "v"))
    rows.append((200, "w0", "p", D(2026, 8, 3), None, "v"))  # unscored row is ignored
    ev = (spark.createDataFrame(rows, "id long, user_id string, prod_id string, "
                                      "feature_date date, score double, model_version string")
          .withColumn("score", F.col("score").cast("decimal(5,4)"))
          .withColumn("scored_at", F.col("feature_date").cast("timestamp"))
          .withColumn("event_type", F.lit("batch"))
          .withColumn("threshold", F.lit(None).cast("decimal(5,4)"))
          .withColumn("explanation", F.lit(None).cast("string")))
    got = {r["week_start"]: r for r in score_drift(ev).collect()}

    def shares(values):
        counts = np.bincount(np.clip(np.floor(np.array(values) * 10).astype(int), 0, 9),
                             minlength=10)
        return (counts + 0.5) / (counts.sum() + 5.0)

    e = shares(july)
    for week, values in ((D(2026, 7, 6), july), (D(2026, 8, 3), august)):
        a = shares(values)
        assert got[week]["reference_month"] == D(2026, 7, 1)
        assert got[week]["n"] == len(values)
        assert abs(got[week]["psi"] - float(np.sum((a - e) * np.log(a / e)))) < 1e-12
    assert got[D(2026, 7, 6)]["psi"] == 0.0 and not got[D(2026, 7, 6)]["drifted"]
    assert got[D(2026, 8, 3)]["drifted"]
