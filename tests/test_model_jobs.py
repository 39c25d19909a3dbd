"""Ensembles on a caller's own features, and the stored-model jobs on the small tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from retentio.operators import gbdt
from retentio.operators.metrics import compute_metrics
from retentio.plans import models
from retentio.sources.snapshots import stored
from tests.conftest import folder

OWN = dict(features=["f0", "f1", "f2"], inputs=2)


def noise(spark, n=50, told=False):
    """Made-up examples: three features, five steps of two values, and a label
    that is noise or, if ``told``, the sign of the first feature."""
    rng = np.random.default_rng(0)
    x, seq = rng.normal(size=(n, 3)), rng.normal(size=(n, 5, 2))
    y = x[:, 0] > 0 if told else rng.random(n) > 0.5
    rows = [(i, *map(float, x[i]), seq[i].tolist(), int(y[i])) for i in range(n)]
    return spark.createDataFrame(
        rows, "id long, f0 double, f1 double, f2 double, seq array<array<double>>, label int")


def test_trees_learn_a_told_label(spark):
    rows = noise(spark, 400, told=True)
    trees = gbdt.fit(rows.where("id < 300"), {"max_depth": 2, "max_iter": 5}, OWN["features"])
    scored = gbdt.score(trees, rows.where("id >= 300"), "score", OWN["features"]).withColumn("v", F.lit(1))
    assert compute_metrics(scored, ["v"]).first().roc_auc > 0.95


def test_retraining_gates_on_rows_of_its_own(spark):
    month = dt.date(2026, 12, 1)
    days = spark.sql("select explode(sequence(date'2026-08-01', date'2026-12-20')) feature_date")
    spans = {r.split: (r.a, r.b) for r in models.retrain_splits(days, month).groupBy("split").agg(
        F.min("feature_date").alias("a"), F.max("feature_date").alias("b")).collect()}
    week = dt.timedelta(days=7)
    assert spans["train"][1] + week < spans["validation"][0]
    assert spans["validation"][1] + week < spans["test"][0]
    assert spans["test"][1] + week < month


@pytest.mark.parametrize("train, column", [(models.gbdt_train, "p_gbdt"), (models.ensemble_train, "score")])
def test_trained_models_rank_later_churners_first(spark, monkeypatch, train, column):
    monkeypatch.setitem(gbdt.DEFAULT_PARAMS, "max_iter", 10)
    scored = train(spark, folder("sf0.01")).select(
        F.col("sbsc_id").alias("id"), "label", F.col(column).alias("score"), F.lit(1).alias("v"))
    assert compute_metrics(scored, ["v"]).first().roc_auc >= 0.70


def test_step_values_are_chosen_by_name(spark):
    ex = spark.sql("select 1L sbsc_id, date'2026-08-05' feature_date, 1 label, 5L fail_cnt_14d, 9L other, "
                   "array(array(1D, 2D, 3D), array(4D, 5D, 6D)) seq")
    row = models.seen_by(models.FeatureGroup(("fail_cnt_14d",), ("cancel_page_visit", "succ_cnt")), ex).first()
    assert row.seq == [[3.0, 1.0], [6.0, 4.0]] and "other" not in row


def test_retraining_is_compared_with_one_fit(spark, monkeypatch):
    monkeypatch.setitem(gbdt.DEFAULT_PARAMS, "max_iter", 2)
    months = [dt.date(2026, 11, 1), dt.date(2026, 12, 1)]
    rows = {(r.month, r.model): r for r in models.retraining_benefit(spark, folder("sf0.001"), months).collect()}
    first, fixed, anew = (rows[k] for k in ((months[0], "retrained"), (months[1], "fixed"), (months[1], "retrained")))
    assert tuple(first)[2:] == tuple(rows[months[0], "fixed"])[2:]
    assert first.n_train == fixed.n_train < anew.n_train and (fixed.n, fixed.positives) == (anew.n, anew.positives)


def test_forecasts_rise_with_the_horizon_and_ignore_the_future(spark, monkeypatch, tmp_path):
    monkeypatch.setitem(gbdt.DEFAULT_PARAMS, "max_iter", 3)
    base, day = folder("sf0.001"), dt.date(2026, 12, 2)
    before = {"payments": "paid_at", "plan_changes": "changed_at", "web_logs": "event_ts"}
    for name, column in before.items():
        rows = spark.read.parquet(f"{base}/{name}.parquet")
        rows.where(F.to_date(column) <= F.lit(day)).write.parquet(f"{tmp_path}/{name}.parquet")
    subs = spark.read.parquet(f"{base}/subscriptions.parquet")
    later = F.col("sbsc_end_dt") > F.lit(day)
    subs.withColumn("sbsc_end_dt", F.when(later, F.date_add("sbsc_end_dt", 900)).otherwise(F.col("sbsc_end_dt"))).write.parquet(
        f"{tmp_path}/subscriptions.parquet")
    got, cut = ({(r.sbsc_id, r.horizon_days): r.p_end for r in models.churn_time_forecast(spark, b, horizons=(7, 28)).collect()}
                for b in (base, str(tmp_path)))
    assert got == pytest.approx(cut, abs=1e-9) and len(got) > 100
    assert all(0 <= p <= got[s, 28] <= 1 for (s, _), p in got.items())
