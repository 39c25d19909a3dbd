"""Jobs over the score history: de-duplication, levels, serving, back-testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import metrics as M
from retentio.operators import scores as S
from retentio.operators.calibration import calibrate
from retentio.operators.state import merge_state
from retentio.session import fresh_work_path
from retentio.sources.snapshots import read_latest, write_version
from retentio.sources.tables import Tables


def score_history_dedupe(spark: SparkSession, base: str) -> DataFrame:
    return S.score_history_dedupe(Tables(spark, base).scored_events)


def risk_levels(spark: SparkSession, base: str, high_from: float = 0.70,
                medium_from: float = 0.40) -> DataFrame:
    return S.risk_levels(Tables(spark, base).scored_events, high_from, medium_from)


def risk_level_distribution(spark: SparkSession, base: str) -> DataFrame:
    return S.risk_level_distribution(Tables(spark, base).scored_events)


def latest_user_metrics(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Fold the score history into the serving table at ``root`` as a new version.

    The version being read is never overwritten.  Without ``root``, a new table is begun.
    """
    root = root or fresh_work_path(spark, "serving")
    events, current = Tables(spark, base).scored_events, read_latest(spark, root)
    rows = S.user_metrics(events) if current is None else S.upsert_user_metrics(current, events)
    return spark.read.parquet(write_version(spark, rows, root)).select(
        "user_id", "prod_id", "score", "risk_level", "model_version", "scored_at")


def top_risk_per_product(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return S.top_risk_per_product(Tables(spark, base).scored_events, k)


def score_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return S.score_quantiles(Tables(spark, base).scored_events)


def explanation_factor_counts(spark: SparkSession, base: str) -> DataFrame:
    return S.explanation_factor_counts(Tables(spark, base).scored_events)


def score_request_serving(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.serve_requests(t.score_requests, t.scored_events)


def score_backtest_set(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.backtest_set(t.scored_events, merge_state(t.subscriptions))


def log_loss(spark: SparkSession, base: str) -> DataFrame:
    return M.log_loss(score_backtest_set(spark, base), ["model_version"])


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return M.curve_sums(score_backtest_set(spark, base), ["model_version"]).select(
        "model_version", "positives", "negatives", "roc_auc")


def pr_auc(spark: SparkSession, base: str) -> DataFrame:
    return M.curve_sums(score_backtest_set(spark, base), ["model_version"]).select(
        "model_version", "positives", "pr_auc")


def precision_at_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return M.precision_at_k(score_backtest_set(spark, base), ["model_version"], k)


def compute_metrics(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return M.compute_metrics(score_backtest_set(spark, base), ["model_version"], k)


def segment_metrics(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    t = Tables(spark, base)
    bt = score_backtest_set(spark, base).join(
        t.products.select("prod_id", "category"), "prod_id", "left")
    bt = bt.withColumn("month", F.trunc("feature_date", "month"))
    group = ["model_version", "category", "month"]
    out = M.compute_metrics(bt, group, k)
    return out.select(*group, "n", "positives", "roc_auc", "pr_auc", "precision_at_k")


def roc_auc_binned(spark: SparkSession, base: str) -> DataFrame:
    return M.binned_roc_auc(score_backtest_set(spark, base), ["model_version"])


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    return M.threshold_sweep(score_backtest_set(spark, base))


def model_kpi_gate(spark: SparkSession, base: str) -> DataFrame:
    return M.kpi_gate(compute_metrics(spark, base))


def score_drift(spark: SparkSession, base: str, bins: int = 10,
                alert_at: float = 0.2) -> DataFrame:
    """Weekly population stability index of each model version's scores against
    its first scoring month, flagging weeks that call for retraining."""
    return S.score_drift(Tables(spark, base).scored_events, bins, alert_at)


def score_calibration(spark: SparkSession, base: str) -> DataFrame:
    """The churn probability observed at each score, per model version."""
    return calibrate(score_backtest_set(spark, base))
