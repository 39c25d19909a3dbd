"""Model jobs: training, storage, scoring, evaluation, tuning and explanation."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.operators import ensemble as E
from retentio.operators import gbdt, lstm
from retentio.operators.features import PAYMENT_FEATURES, PLAN_FEATURES, STATIC_FEATURES
from retentio.operators.features import feature_table as build_feature_table
from retentio.operators.metrics import kpi_gate
from retentio.operators.recovery import RECOVERY_FEATURE, attach_recovery_feature
from retentio.operators.sequences import DEFAULT_STEPS, STEP_FIELDS, attach_active_days, day_sequence
from retentio.operators.spine import (
    DEFAULT_FEATURE_DATES,
    DEFAULT_HORIZON,
    churn_label,
    label_dates,
    split_column,
)
from retentio.operators.state import merge_state
from retentio.session import work_path
from retentio.sources.snapshots import (
    append_new,
    path_exists,
    possible_ids,
    read_latest,
    stored,
    stored_rows,
    write_version,
)
from retentio.sources.tables import Tables

DEFAULT_VERSION = "ensemble-v1"


def examples(spark: SparkSession, base: str, dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES,
             sequences: bool = True, recovery: bool = False) -> DataFrame:
    """Labelled examples with static features, the split and, unless not asked for, the sequence.

    ``recovery`` adds the number of unrecovered failed payments.
    """
    ld = label_dates(dates)
    feats = live_rows(Tables(spark, base), ld, churn_label(), sequences)
    if recovery:
        feats = attach_recovery_feature(feats, Tables(spark, base).payments, ld)
    return feats.withColumn("split", split_column(F.col("feature_date")))


def live_rows(t: Tables, dates: Sequence[dt.date], label: Column, sequences: bool = True) -> DataFrame:
    """Every subscription live on each of ``dates`` with ``label``, static features and, unless not asked for, the sequence."""
    state = merge_state(t.subscriptions)
    if not sequences:
        return build_feature_table(state, t.payments, t.plan_changes, t.web_logs, dates, label)
    subs = attach_active_days(state.where("sbsc_id is not null"), t.payments, t.web_logs, dates)
    feats = build_feature_table(subs, t.payments, t.plan_changes, t.web_logs, dates, label, ["active_days"])
    return feats.withColumn("seq", day_sequence()).drop("active_days")


def split_rows(ex: DataFrame, split: str) -> DataFrame:
    return ex.where(F.col("split") == split)


def model_root(spark: SparkSession, base: str) -> str:
    """Model store folder for one data folder and one set of training settings.

    The folder name fingerprints the data path, the feature list and the
    default training parameters, so a change to any of them never reuses a
    model trained under the old ones.
    """
    key = repr((base.rstrip("/"), STATIC_FEATURES, sorted(gbdt.DEFAULT_PARAMS.items()),
                lstm.ORDER, 16, 5, 0.01))
    return work_path(spark, "models", hashlib.sha1(key.encode()).hexdigest()[:12])


def trained_ensemble(spark: SparkSession, base: str, version: str = DEFAULT_VERSION,
                     ex: DataFrame | None = None) -> E.Ensemble:
    """Load ``version`` from the model store, training and storing it when absent."""
    root = model_root(spark, base)
    if path_exists(spark, f"{root}/{version}/meta"):
        return E.Ensemble.load(spark, root, version)
    ex = ex if ex is not None else stored(examples(spark, base), "examples")
    model = E.fit_ensemble(split_rows(ex, "train"))
    model.save(spark, root, version)
    return model


# ----------------------------------------------------------------------------- trees

def gbdt_train(spark: SparkSession, base: str, max_depth: int = 5,
               version: str = "gbdt-v1") -> DataFrame:
    """Fit trees on the train split, store them, and score the test split."""
    ex = stored(examples(spark, base, sequences=False), "examples")
    model = gbdt.fit(split_rows(ex, "train"), {"max_depth": max_depth})
    path = f"{model_root(spark, base)}/{version}/gbdt"
    model.write().overwrite().save(path)
    return gbdt.score(PipelineModel.load(path), split_rows(ex, "test")).select(
        "sbsc_id", "feature_date", "label", "p_gbdt")


def gbdt_score(spark: SparkSession, base: str, version: str = DEFAULT_VERSION,
               dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES) -> DataFrame:
    """Tree probabilities of every labelled example of ``dates``."""
    model = trained_ensemble(spark, base, version)
    ex = examples(spark, base, dates, sequences=False)
    return gbdt.score(model.trees, ex).select("sbsc_id", "feature_date", "p_gbdt")


# ----------------------------------------------------------------------------- LSTM

def default_lstm_weights(hidden: int = 16) -> dict[str, np.ndarray]:
    return lstm.init_weights(hidden, 3, seed=0)


def lstm_score(spark: SparkSession, base: str, weights: dict[str, np.ndarray] | None = None
               ) -> DataFrame:
    """LSTM probabilities of every labelled sequence for the given weights."""
    from retentio.plans.prepare import build_sequences

    w = weights or default_lstm_weights()
    return lstm.score(build_sequences(spark, base), w).select("sbsc_id", "feature_date", "p_lstm")


def _train_sequences(spark, base):
    from retentio.plans.prepare import build_sequences

    s = build_sequences(spark, base)
    return s.withColumn("split", split_column(F.col("feature_date"))).where(
        F.col("split") == "train")


def lstm_gradient_step(spark: SparkSession, base: str,
                       weights: dict[str, np.ndarray] | None = None) -> DataFrame:
    """Mean clipped log loss and its exact gradient per weight element on the train split."""
    w = weights or default_lstm_weights()
    _, loss, g = lstm.gradient(_train_sequences(spark, base), w)
    return lstm.gradient_rows(spark, g, loss)


def lstm_train(spark: SparkSession, base: str, weights: dict[str, np.ndarray] | None = None,
               epochs: int = 5, lr: float = 0.01, version: str = "lstm-v1") -> DataFrame:
    """Full-batch training from the given (default: seeded) weights; stores the result."""
    w0 = weights or default_lstm_weights()
    w, final_loss = lstm.train(_train_sequences(spark, base), w0, epochs, lr)
    out = lstm.weights_frame(spark, w)
    out.write.mode("overwrite").parquet(f"{model_root(spark, base)}/{version}/lstm")
    return out.withColumn("final_loss", F.lit(final_loss))


# ----------------------------------------------------------------------------- ensemble

def ensemble_train(spark: SparkSession, base: str, version: str = "ensemble-train") -> DataFrame:
    """Fit trees and LSTM on the train split, store them as one version, score the test split."""
    ex = stored(examples(spark, base), "examples")
    model = E.fit_ensemble(split_rows(ex, "train"))
    model.save(spark, model_root(spark, base), version)
    return model.score(split_rows(ex, "test")).select(
        "sbsc_id", "feature_date", "label", "p_gbdt", "p_lstm", "score")


def ensemble_score(spark: SparkSession, base: str, version: str = DEFAULT_VERSION) -> DataFrame:
    ex = stored(examples(spark, base), "examples")
    model = trained_ensemble(spark, base, version, ex)
    return model.score(ex).select("sbsc_id", "feature_date", "p_gbdt", "p_lstm", "score")


def ensemble_evaluate(spark: SparkSession, base: str, version: str = DEFAULT_VERSION,
                      split: str = "test", k: int = 10) -> DataFrame:
    ex = stored(examples(spark, base), "examples")
    model = trained_ensemble(spark, base, version, ex)
    return E.evaluate(model, split_rows(ex, split), k)


def model_store_roundtrip(spark: SparkSession, base: str,
                          version: str = "ensemble-roundtrip") -> DataFrame:
    """Train, store, reload in a fresh session, and score the test split with both."""
    ex = stored(examples(spark, base), "examples")
    test = split_rows(ex, "test")
    root = model_root(spark, base)
    model = E.fit_ensemble(split_rows(ex, "train"))
    model.save(spark, root, version)
    before = model.score(test).select("sbsc_id", "feature_date",
                                      F.col("score").alias("score_before"))
    fresh = spark.newSession()
    reloaded = E.Ensemble.load(fresh, root, version)
    after = reloaded.score(test).select("sbsc_id", "feature_date",
                                        F.col("score").alias("score_after"))
    return (before.join(after, ["sbsc_id", "feature_date"])
            .select("sbsc_id", "feature_date", F.lit(version).alias("model_version"),
                    "score_before", "score_after"))


def top_factors(spark: SparkSession, base: str, feature_date: dt.date = dt.date(2026, 12, 16),
                version: str = DEFAULT_VERSION, n: int = 3) -> DataFrame:
    model = trained_ensemble(spark, base, version)
    return E.top_factors(model, examples(spark, base, [feature_date]), n)


def draw_trials(n_trials: int, seed: int) -> list[tuple[int, int, float, int]]:
    """Seeded random search space: depth in [2, 6], rate in [0.01, 0.3], hidden in [4, 32]."""
    rng = random.Random(seed)
    return [(t, rng.randint(2, 6), rng.uniform(0.01, 0.3), rng.randint(4, 32))
            for t in range(n_trials)]


def try_settings(train: DataFrame, valid: DataFrame, trials: Sequence[tuple[int, int, float, int]],
                 k: int, parallel: int) -> list[tuple]:
    """Fit every trial on ``train`` and measure it on ``valid``, some trials at a time.

    Each trial is a distributed ensemble fit on the same counted rows; only settings and
    metrics reach the driver.  Returns (trial, depth, rate, hidden, roc_auc, precision_at_k, model).
    """
    counted = E.count_rows(train)

    def run(trial):
        t, depth, rate, hidden = trial
        model = E.fit_ensemble(train, {"max_depth": depth, "learning_rate": rate},
                               hidden=hidden, epochs=3, lr=0.05, rows=counted)
        model.version = f"trial-{t}"
        m = E.evaluate(model, valid, k).first()
        return (t, depth, float(rate), hidden, m and m["roc_auc"], m and m["precision_at_k"], model)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            return list(pool.map(run, trials))
    finally:
        counted.trees.groups.unpersist()


def best_trial(results: list[tuple]) -> tuple | None:
    """The trial with the highest ROC-AUC, ties to the earlier one; None if none has any."""
    scored = [r for r in results if r[4] is not None]
    return max(scored, key=lambda r: (r[4], -r[0])) if scored else None


def hyperparameter_tune(spark: SparkSession, base: str, n_trials: int = 5, seed: int = 42,
                        k: int = 10, keep_version: str = "tuned-best",
                        parallel: int = 5) -> DataFrame:
    """Seeded random search over depth, learning rate and LSTM size, by validation ROC-AUC.

    The examples are built and stored once for all trials.  The best trial's
    model is stored.
    """
    ex = stored(examples(spark, base), "examples")
    results = try_settings(split_rows(ex, "train"), split_rows(ex, "validation"),
                           draw_trials(n_trials, seed), k, parallel)
    best = best_trial(results)
    if best is not None:
        best[6].save(spark, model_root(spark, base), keep_version)
    rows = [(t, d, r, h, a, p, best is not None and t == best[0])
            for t, d, r, h, a, p, _ in results]
    return spark.createDataFrame(
        rows, "trial int, max_depth int, learning_rate double, lstm_hidden int, roc_auc double, "
              "precision_at_k double, is_best boolean")


BENEFIT_MONTHS = (dt.date(2026, 10, 1), dt.date(2026, 11, 1), dt.date(2026, 12, 1))


def retraining_benefit(spark: SparkSession, base: str, months: Sequence[dt.date] = BENEFIT_MONTHS, k: int = 10,
                       parallel: int = 3) -> DataFrame:
    """Measure in each month a model fitted anew on all earlier labels, and the first month's model unchanged."""
    ex = stored(examples(spark, base), "benefit_examples")

    def known(month: dt.date) -> DataFrame:
        return ex.where(F.date_add("feature_date", DEFAULT_HORIZON) < F.lit(month))

    def fit(month: dt.date) -> tuple[E.Ensemble, int]:
        model = E.fit_ensemble(known(month))
        model.version = f"{month:%Y-%m}"
        return model, known(month).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        fitted = list(pool.map(fit, months))
    rows = []
    for month, own in zip(months, fitted):
        test = ex.where(F.trunc("feature_date", "month") == F.lit(month))
        for name, (model, n_train) in (("retrained", own), ("fixed", fitted[0])):
            m = E.evaluate(model, test, k).first()
            rows.append((month, name, n_train, m.n, m.positives, m.roc_auc, m.pr_auc, m.precision_at_k))
    return spark.createDataFrame(rows, "month date, model string, n_train bigint, n bigint, positives bigint, "
                                       "roc_auc double, pr_auc double, precision_at_k double")


FORECAST_HORIZONS = (7, 14, 21, 28)
STEP_FEATURES = [f"{c}_{i}" for i in range(DEFAULT_STEPS) for c in STEP_FIELDS]


def churn_time_forecast(spark: SparkSession, base: str, day: dt.date = dt.date(2026, 12, 2),
                        horizons: Sequence[int] = FORECAST_HORIZONS, version: str = "churn-time",
                        parallel: int = 4) -> DataFrame:
    """For each subscription live on ``day``, its probability of ending within each of ``horizons`` days.

    One tree model per horizon learns from the feature dates whose horizon ends by
    ``day``, so nothing later counts.  It sees the static features and every value of the
    daily sequence, and is stored under ``version``.  A longer horizon never gets a lower
    probability than a shorter one.
    """
    dates = sorted({d for d in DEFAULT_FEATURE_DATES if d + dt.timedelta(days=min(horizons)) <= day} | {day})
    seqs = live_rows(Tables(spark, base), dates, F.date_diff("sbsc_end_dt", "feature_date"))
    steps = [F.col("seq")[i // len(STEP_FIELDS)][i % len(STEP_FIELDS)].alias(c) for i, c in enumerate(STEP_FEATURES)]
    ex = stored(seqs.select(*[c for c in seqs.columns if c != "seq"], *steps), "forecast_examples")
    live, seen = ex.where(F.col("feature_date") == F.lit(day)), [*STATIC_FEATURES, *STEP_FEATURES]

    def forecast(horizon: int) -> DataFrame:
        known = ex.where(F.date_add("feature_date", horizon) <= F.lit(day))
        ends = F.coalesce(F.col("label") <= horizon, F.lit(False)).cast("int")
        path = f"{model_root(spark, base)}/{version}/within-{horizon}"
        gbdt.fit(known.withColumn("label", ends), features=seen).write().overwrite().save(path)
        scored = gbdt.score(PipelineModel.load(path), live, "p_end", seen)
        return scored.select("sbsc_id", F.lit(horizon).alias("horizon_days"), "user_id", "prod_id", "p_end")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = reduce(DataFrame.union, pool.map(forecast, horizons))
    so_far = Window.partitionBy("sbsc_id").orderBy("horizon_days")
    return rows.withColumn("p_end", F.max("p_end").over(so_far))


# ----------------------------------------------------------------------------- feature groups

@dataclass(frozen=True)
class FeatureGroup:
    """What a model may see: static features, and which values of each sequence step."""

    static: tuple[str, ...]
    steps: tuple[str, ...] = STEP_FIELDS


FEATURE_GROUPS = {
    "transactions": FeatureGroup((*PAYMENT_FEATURES, *PLAN_FEATURES), ("succ_cnt", "fail_cnt")),
    "all": FeatureGroup(tuple(STATIC_FEATURES)),
    "all_recovery": FeatureGroup((*STATIC_FEATURES, RECOVERY_FEATURE)),
}


def seen_by(group: FeatureGroup, ex: DataFrame) -> DataFrame:
    """The examples with the features and step values of ``group`` and no others."""
    places = [STEP_FIELDS.index(c) for c in group.steps]
    steps = F.transform("seq", lambda step: F.array(*(step[i] for i in places)))
    return ex.select(*E.KEYS, "label", *group.static, steps.alias("seq"))


def feature_group_comparison(spark: SparkSession, base: str, groups: Mapping[str, FeatureGroup] = FEATURE_GROUPS,
                             k: int = 10, parallel: int = 3) -> DataFrame:
    """Fit one ensemble for each group of features on the train split and measure it on the test split.

    The examples are built and stored once.  Each model receives a view of them that
    holds only its own features.
    """
    recovery = any(RECOVERY_FEATURE in g.static for g in groups.values())
    ex = stored(examples(spark, base, recovery=recovery), "group_examples")

    def compare(item: tuple[str, FeatureGroup]) -> tuple:
        name, group = item
        seen = {split: seen_by(group, split_rows(ex, split)) for split in ("train", "test")}
        model = E.fit_ensemble(seen["train"], features=group.static, inputs=len(group.steps))
        model.version = name
        m = E.evaluate(model, seen["test"], k).first()
        return name, len(group.static), len(group.steps), m.n, m.positives, m.roc_auc, m.pr_auc, m.precision_at_k

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(compare, groups.items()))
    return spark.createDataFrame(rows, "feature_group string, n_static int, seq_width int, n bigint, positives bigint, "
                                       "roc_auc double, pr_auc double, precision_at_k double")


# ----------------------------------------------------------------------------- batch scoring

SCORING_DATE = dt.date(2026, 12, 16)
DEFAULT_RUN_AT = dt.datetime(2027, 1, 1)


def live_examples(spark: SparkSession, base: str, feature_date: dt.date) -> DataFrame:
    """Every subscription live on ``feature_date`` with static features and sequence."""
    return live_rows(Tables(spark, base), [feature_date], F.lit(None).cast("int"))


def score_events(model: E.Ensemble, ex: DataFrame, run_at: dt.datetime,
                 threshold: float = 0.70) -> DataFrame:
    """Score-history rows for examples: rounded score, level, top-3 factors as JSON."""
    from retentio.functions.scoring import risk_level, stable_id

    scored = model.score(ex).select("sbsc_id", "feature_date", "user_id", "prod_id", "score")
    factors = (E.top_factors(model, ex, 3)
               .groupBy("sbsc_id", "feature_date")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "name", "contribution")))
                    .alias("f")))
    explanation = F.to_json(F.struct(F.transform("f", lambda x: F.struct(
        x["name"].alias("name"), x["contribution"].alias("contribution"))).alias("top_factors")))
    score4 = F.round("score", 4).cast("decimal(5,4)")
    return (scored.join(factors, ["sbsc_id", "feature_date"], "left")
            .select(stable_id(F.lit(model.version), F.col("sbsc_id"), F.col("feature_date"))
                    .alias("id"), "sbsc_id", "user_id", "prod_id",
                    F.lit("daily_batch").alias("event_type"), "feature_date",
                    score4.alias("score"), F.lit(threshold).cast("decimal(5,4)").alias("threshold"),
                    risk_level(score4).alias("risk_level"),
                    F.lit(model.version).alias("model_version"),
                    F.coalesce(explanation, F.lit('{"top_factors":[]}')).alias("explanation"),
                    F.lit(run_at).cast("timestamp").alias("scored_at")))


def daily_batch_scoring(spark: SparkSession, base: str, feature_date: dt.date = SCORING_DATE,
                        version: str = DEFAULT_VERSION, run_at: dt.datetime = DEFAULT_RUN_AT,
                        history_path: str | None = None,
                        serving_root: str | None = None) -> DataFrame:
    """Score a date with a stored ensemble, append the history once, refresh current scores.

    The history append is keyed by a stable id (so a rerun adds nothing) and
    the serving table gets a new committed snapshot built from the previous
    one, never overwriting the snapshot it reads.
    """
    from retentio.operators.scores import upsert_user_metrics, user_metrics
    from retentio.session import fresh_work_path
    t = Tables(spark, base)
    model = trained_ensemble(spark, base, version)
    live = stored(live_examples(spark, base, feature_date), "live_examples")
    rows = stored(score_events(model, live, run_at), "batch_scores")
    if history_path is None:
        history_path = fresh_work_path(spark, "score_history")
        t.scored_events.write.parquet(history_path)
    event_cols = [c for c in t.scored_events.columns]
    key = ["user_id", "prod_id", "feature_date", "model_version"]
    append_new(spark, rows.select(*event_cols), history_path, key)
    # A row whose preferred id was taken is stored under another one, which is the one to publish.
    ids = stored_rows(spark.read.parquet(history_path), rows, key).select(F.col("id").alias("stored_id"), *key)
    mine = F.array_contains(possible_ids(F.col("id")), F.col("stored_id"))
    rows = stored(rows.join(ids, key).where(mine).withColumn("id", F.col("stored_id")).drop("stored_id"), "stored_scores")
    if serving_root is None:
        serving_root = fresh_work_path(spark, "serving")
        write_version(spark, user_metrics(t.scored_events), serving_root)
    current = read_latest(spark, serving_root)
    write_version(spark, upsert_user_metrics(current, rows.select(*event_cols)), serving_root)
    return rows.select("id", "sbsc_id", "user_id", "prod_id", "event_type", "feature_date",
                         "score", "threshold", "risk_level", "model_version", "explanation")


# ----------------------------------------------------------------------------- retraining

RETRAIN_MONTHS = (dt.date(2026, 11, 1), dt.date(2026, 12, 1))
SPLIT_DAYS = 28


def retrain_splits(known: DataFrame, month: dt.date) -> DataFrame:
    """Examples known before ``month`` with their ``split``: the last four weeks gate the
    model, the four weeks before tune it, and the rest trains it.  No label reaches
    into the next split."""
    gate_from = month - dt.timedelta(days=SPLIT_DAYS)
    split = split_column(F.col("feature_date"), DEFAULT_HORIZON,
                         gate_from - dt.timedelta(days=SPLIT_DAYS), gate_from)
    return (known.where(F.date_add("feature_date", DEFAULT_HORIZON) < F.lit(month))
            .withColumn("split", split).where("split is not null"))


def monthly_retrain(spark: SparkSession, base: str, months: Sequence[dt.date] = RETRAIN_MONTHS,
                    n_trials: int = 3, seed: int = 42, k: int = 10, parallel: int = 3) -> DataFrame:
    """For each month: tune on data labelled before it, refit, gate and store a version.

    The final model learns from the training and tuning rows and must meet the quality
    targets on the latest four weeks, which it has not seen.  A version is stored for
    every month, and its row says whether it passed.  A month whose tuning rows lack a
    class gets the first trial's settings.
    """
    examples_all = stored(examples(spark, base), "examples")

    def retrain(month: dt.date) -> tuple:
        rows = retrain_splits(examples_all, month)
        train, tuning, unseen = (split_rows(rows, s) for s in ("train", "validation", "test"))
        trials = try_settings(train, tuning, draw_trials(n_trials, seed), k, parallel)
        _, depth, rate, hidden, *_ = best_trial(trials) or trials[0]
        model = E.fit_ensemble(train.unionByName(tuning),
                               {"max_depth": depth, "learning_rate": rate}, hidden=hidden)
        model.save(spark, model_root(spark, base), f"monthly-{month:%Y-%m}")
        gate = kpi_gate(E.measure(model, unseen, k)).first()
        measured = [gate and gate[c] for c in ("roc_auc", "pr_auc", "precision_at_k")]
        return month, model.version, depth, rate, hidden, *measured, bool(gate and gate["passed"])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        out = list(pool.map(retrain, months))
    return spark.createDataFrame(out, "month date, model_version string, max_depth int, "
                                      "learning_rate double, lstm_hidden int, roc_auc double, "
                                      "pr_auc double, precision_at_k double, passed boolean")
