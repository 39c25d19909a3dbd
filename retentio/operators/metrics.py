"""Exact ranking metrics of scores against realised churn, per group.

ROC-AUC (ties count half), average precision as a step sum over distinct
scores, precision at k, and log loss.

Scale plan for the exact curve sums: a global window ordered by score would
put every row of a group in one task.  Instead

1. rows are reduced to one row per (group, distinct score) with positive and
   negative counts (combined map-side);
2. scores are cut into fixed or equally full buckets; a window over the per-bucket totals
   (at most ``buckets`` rows per group) gives the counts ranked above each
   bucket;
3. a window partitioned by (group, bucket) finishes the running counts.

All pair counts are formed in double, so P * N cannot overflow.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators.scores import scored

CLIP = 1e-7
DEFAULT_BUCKETS = 1024


def _ns_join(a: DataFrame, b: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating NULL keys as equal (a NULL segment is its own group)."""
    if not cols:
        raise ValueError("at least one join column is required")
    b2 = b.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                  *[c for c in b.columns if c not in cols])
    cond = None
    for c in cols:
        e = a[c].eqNullSafe(b2[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return a.join(b2, cond, how).drop(*[f"_r_{c}" for c in cols])


def score_edges(df: DataFrame, score: str = "score", buckets: int = DEFAULT_BUCKETS) -> list[float]:
    """Bounds that cut the scores into about equally full buckets, however they cluster."""
    shares = [i / buckets for i in range(1, buckets)]
    return df.select(F.col(score).cast("double").alias("_s")).approxQuantile("_s", shares, 0.5 / buckets)


def curve_sums(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label",
               buckets: int = DEFAULT_BUCKETS, edges: Sequence[float] | None = None) -> DataFrame:
    """Per group: n, positives, negatives, roc_auc and pr_auc, exact.

    ``roc_auc`` is NULL without both classes, ``pr_auc`` NULL without positives.
    Scores are bucketed by ``floor(score * buckets)`` clamped to the bucket
    range, which keeps the order of any real scores.  Where scores cluster, give the
    ``edges`` of buckets instead (see ``score_edges``); the result is the same.
    """
    group = list(group)
    s = df.select(*group, F.col(score).cast("double").alias("_s"),
                  F.col(label).cast("long").alias("_y"))
    per_score = s.groupBy(*group, "_s").agg(F.sum("_y").alias("_p"),
                                            (F.count("*") - F.sum("_y")).alias("_n"))
    bucket = F.least(F.greatest(F.floor(F.col("_s") * buckets), F.lit(0)), F.lit(buckets - 1))
    if edges:
        splits = [-float("inf"), *sorted(set(edges)), float("inf")]
        per_score = Bucketizer(splits=splits, inputCol="_s", outputCol="_b").transform(per_score)
    else:
        per_score = per_score.withColumn("_b", bucket.cast("int"))
    per_bucket = per_score.groupBy(*group, "_b").agg(F.sum("_p").alias("_bp"),
                                                     F.sum("_n").alias("_bn"))
    gw = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    above = gw.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *group, "_b",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_tp0"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_fp0"),
        F.sum("_bp").over(gw).alias("_totp"), F.sum("_bn").over(gw).alias("_totn"))
    joined = _ns_join(per_score, offsets, group + ["_b"])
    within = (Window.partitionBy(*group, "_b").orderBy(F.col("_s").desc())
              .rowsBetween(Window.unboundedPreceding, 0))
    run = joined.select(
        *group, "_p", "_n", "_totp", "_totn",
        (F.col("_tp0") + F.sum("_p").over(within)).alias("_tp"),
        (F.col("_fp0") + F.sum("_n").over(within)).alias("_fp"))
    p, n = F.col("_p").cast("double"), F.col("_n").cast("double")
    auc_part = p * (F.col("_totn").cast("double") - F.col("_fp") + n / 2.0)
    ap_part = F.when(F.col("_p") > 0, (p / F.col("_totp")) * F.col("_tp") / (F.col("_tp") + F.col("_fp")))
    agg = run.groupBy(*group).agg(
        F.max("_totp").alias("positives"), F.max("_totn").alias("negatives"),
        F.sum(auc_part).alias("_auc"), F.sum(ap_part).alias("_ap"))
    P, N = F.col("positives"), F.col("negatives")
    return agg.select(
        *group, (P + N).cast("bigint").alias("n"), P.cast("bigint").alias("positives"),
        N.cast("bigint").alias("negatives"),
        F.when((P > 0) & (N > 0), F.col("_auc") / (P.cast("double") * N.cast("double")))
        .alias("roc_auc"),
        F.when(P > 0, F.col("_ap")).alias("pr_auc"))


def precision_at_k(df: DataFrame, group: Sequence[str], k: int = 10, score: str = "score",
                   label: str = "label", order: Sequence[Column] | None = None) -> DataFrame:
    """Mean label of the k highest scores per group, divided by ``min(k, rows)``.

    ``order`` gives the tie-break after the score (default: larger ``id`` first).
    ``row_number() <= k`` becomes a per-task WindowGroupLimit before the shuffle.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    group = list(group)
    ties = list(order) if order is not None else [F.col("id").desc()]
    gw = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    w = gw.orderBy(F.col(score).desc(), *ties)
    top = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    hits = top.groupBy(*group).agg(F.sum(F.col(label)).alias("_hits"), F.count("*").alias("_m"))
    return hits.select(*group, F.lit(k).cast("int").alias("k"),
                       (F.col("_hits") / F.col("_m")).cast("double").alias("precision_at_k"))


def log_loss(df: DataFrame, group: Sequence[str], score: str = "score",
             label: str = "label") -> DataFrame:
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(CLIP)), F.lit(1 - CLIP))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return df.groupBy(*group).agg(F.count("*").alias("n"), F.avg(loss).alias("log_loss"))


def compute_metrics(df: DataFrame, group: Sequence[str], k: int = 10, score: str = "score",
                    label: str = "label", order: Sequence[Column] | None = None,
                    edges: Sequence[float] | None = None) -> DataFrame:
    """n, positives, positive_rate, roc_auc, pr_auc and precision_at_k per group."""
    sums = curve_sums(df, group, score, label, edges=edges)
    pk = precision_at_k(df, group, k, score, label, order).drop("k")
    out = _ns_join(sums, pk, list(group), "left")
    return out.select(*group, "n", "positives",
                      (F.col("positives") / F.col("n")).cast("double").alias("positive_rate"),
                      "roc_auc", "pr_auc", "precision_at_k")


def binned_roc_auc(df: DataFrame, group: Sequence[str], width: float = 0.001,
                   score: str = "score", label: str = "label") -> DataFrame:
    """ROC-AUC from fixed-width score histograms; ties within a bin count half.

    The error is at most half the share of positive-negative pairs that share
    a bin.  Only one row per (group, bin) is ever windowed.
    """
    group = list(group)
    nbins = int(round(1 / width))
    b = F.least(F.floor(F.col(score) * nbins), F.lit(nbins - 1)).cast("int")
    hist = df.groupBy(*group, b.alias("_b")).agg(
        F.sum(F.col(label)).alias("_p"), (F.count("*") - F.sum(F.col(label))).alias("_n"))
    gw = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    below = gw.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    run = hist.select(*group, "_p", "_n",
                      F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_nb"))
    part = F.col("_p").cast("double") * (F.col("_nb") + F.col("_n") / 2.0)
    agg = run.groupBy(*group).agg(F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"),
                                  F.sum(part).alias("_a"))
    P, N = F.col("positives"), F.col("negatives")
    return agg.select(*group, P.cast("bigint").alias("positives"),
                      N.cast("bigint").alias("negatives"),
                      F.when((P > 0) & (N > 0), F.col("_a") / (P.cast("double") * N.cast("double")))
                      .alias("roc_auc"))


SWEEP_STEP = Decimal("0.05")


def threshold_sweep(df: DataFrame, group: Sequence[str] = ("model_version",),
                    steps: int = 19) -> DataFrame:
    """Sends, caught, precision, recall and send share at thresholds 0.05 .. 0.95.

    Each row is counted once in the band of the highest threshold it reaches
    (exact decimal arithmetic); a window over at most ``steps + 1`` bands per
    group turns band counts into ``score >= t`` counts.
    """
    group = list(group)
    band = F.least(F.floor(F.col("score") * 20), F.lit(steps)).cast("int")
    bands = df.groupBy(*group, band.alias("_band")).agg(
        F.count("*").alias("_c"), F.sum("label").alias("_y"))
    totals = df.groupBy(*group).agg(F.count("*").alias("_rows"),
                                    F.sum("label").alias("_pos"))
    grid = totals.select(*group, "_rows", "_pos",
                         F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("_i"))
    gw = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    at_least = gw.orderBy(F.col("_i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cells = _ns_join(grid, bands.withColumnRenamed("_band", "_i"), group + ["_i"], "left")
    cells = cells.select(*group, "_i", "_rows", "_pos",
                         F.coalesce(F.sum("_c").over(at_least), F.lit(0)).alias("sends"),
                         F.coalesce(F.sum("_y").over(at_least), F.lit(0)).alias("caught"))
    return cells.select(
        *group, (F.col("_i") * F.lit(SWEEP_STEP)).cast("decimal(5,4)").alias("threshold"),
        F.col("sends").cast("bigint").alias("sends"), F.col("caught").cast("bigint").alias("caught"),
        F.when(F.col("sends") > 0, F.col("caught") / F.col("sends")).alias("precision"),
        F.when(F.col("_pos") > 0, F.col("caught") / F.col("_pos")).alias("recall"),
        (F.col("sends") / F.col("_rows")).cast("double").alias("send_share"))


def kpi_gate(metrics: DataFrame, roc_target: float = 0.78, pr_lift: float = 1.3,
             patk_target: float = 0.35) -> DataFrame:
    """Pass/fail of each model version against the three quality targets."""
    roc_ok = F.coalesce(F.col("roc_auc") >= roc_target, F.lit(False))
    pr_ok = F.coalesce(F.col("pr_auc") >= F.lit(pr_lift) * F.col("positive_rate"), F.lit(False))
    pk_ok = F.coalesce(F.col("precision_at_k") >= patk_target, F.lit(False))
    return metrics.select("model_version", "roc_auc", "pr_auc", "precision_at_k",
                          roc_ok.alias("roc_ok"), pr_ok.alias("pr_ok"), pk_ok.alias("patk_ok"),
                          (roc_ok & pr_ok & pk_ok).alias("passed"))


BACKTEST_CUTOFF = dt.date(2026, 12, 24)


def backtest_set(events: DataFrame, state: DataFrame, cutoff: dt.date = BACKTEST_CUTOFF,
                 horizon: int = 7) -> DataFrame:
    """Each de-duplicated past score with label 1 when a subscription of the same
    user and product ended 1..horizon days after its feature date.

    Each end date is expanded to the ``horizon`` feature dates it labels, so
    the label is an exact equi-join, not a range join.
    """
    out = with_outcome(scored(events).where(F.col("feature_date") <= F.lit(cutoff)), state, horizon)
    return out.select("id", "user_id", "prod_id", "feature_date", "model_version", "score", "label")


def with_outcome(scores: DataFrame, state: DataFrame, horizon: int = 7) -> DataFrame:
    """Add ``label``: 1 when a subscription of the user and product ended 1..horizon days after the feature date."""
    ends = state.where(F.col("sbsc_end_dt").isNotNull()).select(
        "user_id", "prod_id",
        F.explode(F.sequence(F.date_sub("sbsc_end_dt", horizon), F.date_sub("sbsc_end_dt", 1)))
        .alias("feature_date")).distinct().withColumn("_hit", F.lit(1))
    out = scores.join(ends, ["user_id", "prod_id", "feature_date"], "left")
    return out.withColumn("label", F.coalesce("_hit", F.lit(0)).cast("int")).drop("_hit")
