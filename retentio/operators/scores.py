"""Score history: de-duplication, risk levels, current scores, serving.

Reductions to "the latest row per key" use ``groupBy(key).agg(max(struct))``
rather than a ranking window: the aggregate is combined map-side, so a hot
key (one product holds half of all subscriptions) is reduced in every task
before the shuffle instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.json import top_factors
from retentio.functions.scoring import DEFAULT_HIGH, DEFAULT_MEDIUM, risk_level

SCORE_KEY = ["user_id", "prod_id", "feature_date", "model_version"]
EVENT_COLUMNS = ["id", "user_id", "prod_id", "event_type", "feature_date", "score", "threshold",
                 "model_version", "explanation", "scored_at"]


def latest_per_key(df: DataFrame, key: list[str], order: list[str],
                   count_col: str | None = None) -> DataFrame:
    """Keep, per ``key``, the row that is greatest by ``order`` (then the rest of the row)."""
    rest = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      F.struct(*rest).alias("_row"))
    aggs = [F.max(packed).alias("_m")]
    if count_col:
        aggs.append(F.count("*").alias(count_col))
    out = df.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key] + [F.col(f"_m._row.{c}").alias(c) for c in rest]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def dedupe_scores(events: DataFrame, with_runs: bool = False) -> DataFrame:
    """One score per (user, product, feature date, version): latest scored_at, then larger id."""
    return latest_per_key(events.select(*EVENT_COLUMNS), SCORE_KEY, ["scored_at", "id"],
                          "n_runs" if with_runs else None)


def scored(events: DataFrame) -> DataFrame:
    """De-duplicated, non-null scores of the history."""
    return dedupe_scores(events.where(F.col("score").isNotNull()))


def with_risk(df: DataFrame, high_from: float = DEFAULT_HIGH,
              medium_from: float = DEFAULT_MEDIUM) -> DataFrame:
    return df.withColumn("risk_level", risk_level("score", high_from, medium_from))


def risk_levels(events: DataFrame, high_from: float = DEFAULT_HIGH,
                medium_from: float = DEFAULT_MEDIUM) -> DataFrame:
    s = with_risk(scored(events), high_from, medium_from)
    return s.select("id", "user_id", "prod_id", "feature_date", "model_version", "score",
                    "risk_level")


def risk_level_distribution(events: DataFrame) -> DataFrame:
    s = with_risk(scored(events))
    counts = s.groupBy("feature_date", "model_version", "risk_level").agg(
        F.count("*").alias("n"), F.avg(F.col("score").cast("double")).alias("mean_score"))
    per_day = Window.partitionBy("feature_date", "model_version")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_day))


def current_scores(events: DataFrame) -> DataFrame:
    """Current score per (user_id, prod_id): latest feature date, then scored_at, then id."""
    s = events.where(F.col("score").isNotNull()).select(*EVENT_COLUMNS)
    return latest_per_key(s, ["user_id", "prod_id"], ["feature_date", "scored_at", "id"])


def user_metrics(events: DataFrame) -> DataFrame:
    """Serving table rows: one current score per user and product with its risk level."""
    cur = with_risk(current_scores(events))
    return cur.select("user_id", "prod_id", "score", "risk_level", "model_version", "scored_at",
                      "feature_date", "id")


def upsert_user_metrics(current: DataFrame, new_events: DataFrame) -> DataFrame:
    """Fold new score events into a serving table; order and replays do not matter."""
    cols = ["user_id", "prod_id", "score", "model_version", "scored_at", "feature_date", "id"]
    both = current.select(*cols).unionByName(
        new_events.where(F.col("score").isNotNull()).select(*cols))
    latest = latest_per_key(both, ["user_id", "prod_id"], ["feature_date", "scored_at", "id"])
    return with_risk(latest).select("user_id", "prod_id", "score", "risk_level", "model_version",
                                    "scored_at", "feature_date", "id")


def top_risk_per_product(events: DataFrame, k: int = 10) -> DataFrame:
    """The k highest current scores per product, ties by user_id.

    ``row_number() <= k`` lets Spark insert a partial per-task limit
    (WindowGroupLimit) before the shuffle, so even the largest product sends
    at most k rows per task.
    """
    cur = current_scores(events)
    w = Window.partitionBy("prod_id").orderBy(F.col("score").desc(), F.col("user_id").asc())
    return (cur.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("prod_id", F.col("rank").cast("int"), "user_id", "score", "model_version"))


def score_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p10/p50/p90/p99 of scores per version and month (rank error 1/accuracy)."""
    s = scored(events).withColumn("month", F.trunc("feature_date", "month"))
    q = F.percentile_approx(F.col("score").cast("double"), [0.10, 0.50, 0.90, 0.99], accuracy)
    out = s.groupBy("model_version", "month").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("model_version", "month", "n",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90", "p99"])])


def explanation_factor_counts(events: DataFrame, high_from: float = DEFAULT_HIGH) -> DataFrame:
    """Per version, month and factor: events listing it, summed and mean contribution."""
    high = events.where(F.col("score").isNotNull() & (F.col("score") >= F.lit(high_from)))
    entries = high.select("id", "model_version", F.trunc("feature_date", "month").alias("month"),
                          F.explode(top_factors("explanation")).alias("f"))
    entries = entries.select("id", "model_version", "month", F.col("f.name").alias("name"),
                             F.col("f.contribution").alias("contribution"))
    out = entries.groupBy("model_version", "month", "name").agg(
        F.count_distinct("id").alias("n_events"),
        F.sum("contribution").alias("sum_contribution"),
        F.count("*").alias("_entries"))
    return (out.withColumn("mean_contribution", F.col("sum_contribution") / F.col("_entries"))
            .drop("_entries").where(F.col("n_events") >= 1))


def score_history_dedupe(events: DataFrame) -> DataFrame:
    d = dedupe_scores(events, with_runs=True)
    return d.select("user_id", "prod_id", "feature_date", "model_version", "id", "score",
                    "threshold", "event_type", "scored_at", "n_runs")


def serve_requests(requests: DataFrame, events: DataFrame, bucket: str = "day") -> DataFrame:
    """Answer each score request from the history as of its request time.

    ``bucket`` ("day" or "hour") is how finely a busy user-product's rows are
    split across tasks; it never changes the answer.
    """
    from retentio.operators.asof import asof_backward

    # Repeated request ids are exact copies (retries), so distinct keeps one each.
    reqs = requests.select("request_id", "user_id", "prod_id", "requested_at").distinct()
    ev = events.where(F.col("score").isNotNull()).select(
        "user_id", "prod_id", "scored_at", F.col("id").alias("event_id"), "model_version",
        "score", "explanation")
    joined = asof_backward(reqs, ev, ["user_id", "prod_id"], "requested_at", "scored_at",
                           "event_id", ["event_id", "model_version", "score", "explanation"],
                           bucket)
    score = F.col("score").cast("double")
    factors = F.when(F.col("event_id").isNotNull(), top_factors("explanation"))
    return joined.select("request_id", "user_id", "prod_id", "requested_at", "event_id",
                         "model_version", score.alias("score"),
                         risk_level(F.col("score")).alias("risk_level"),
                         factors.alias("top_factors"))


def _dense(counts: Column, bins: int) -> Column:
    """A ``bins``-long array of counts from an array of (bin, n) structs; missing bins are 0."""
    m = F.map_from_entries(counts)
    return F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                       lambda i: F.coalesce(F.element_at(m, i), F.lit(0).cast("bigint")))


def _shares(counts: Column, bins: int) -> Column:
    """Bin shares smoothed by half a count per bin, so an empty bin never divides by zero."""
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return F.transform(counts, lambda x: (x + F.lit(0.5)) / (total + F.lit(0.5 * bins)))


def _mean(total: str, n: str) -> Column:
    """Mean from an exact decimal sum, divided once in double precision."""
    return F.sum(total).cast("double") / F.sum(n)


def score_drift(events: DataFrame, bins: int = 10, alert_at: float = 0.2) -> DataFrame:
    """Weekly score-distribution shift of each model version against its first month.

    A version's reference is the calendar month in which it first scored,
    the scores closest to its training data.  Scores fall into ``bins``
    equal-width bins of [0, 1]; for each (version, ISO week starting Monday)
    the population stability index ``sum((a - e) * ln(a / e))`` compares the
    week's smoothed bin shares ``a`` with the reference shares ``e``.  A week
    at or above ``alert_at`` is flagged as drifted.

    The de-duplicated scores are reduced once to counts per (version, week,
    month, bin), combined map-side; everything after that works on at most
    ``bins`` rows per version and week.
    """
    slim = events.where(F.col("score").isNotNull()).select(*SCORE_KEY, "scored_at", "id", "score")
    s = latest_per_key(slim, SCORE_KEY, ["scored_at", "id"]).select(
        "model_version", "feature_date", "score")
    bin_of = F.floor(F.col("score").cast("double") * bins).cast("int")
    s = s.withColumn("bin", F.greatest(F.least(bin_of, F.lit(bins - 1)), F.lit(0)))
    cells = s.groupBy(
        "model_version", F.date_trunc("week", "feature_date").cast("date").alias("week_start"),
        F.trunc("feature_date", "month").alias("month"), "bin").agg(
        F.count("*").alias("n"), F.sum("score").alias("score_sum"))
    first = Window.partitionBy("model_version")
    cells = cells.withColumn("reference_month", F.min("month").over(first))
    ref = (cells.where(F.col("month") == F.col("reference_month"))
           .groupBy("model_version", "reference_month", "bin")
           .agg(F.sum("n").alias("n"), F.sum("score_sum").alias("score_sum"))
           .groupBy("model_version", "reference_month")
           .agg(F.collect_list(F.struct("bin", "n")).alias("_rc"),
                _mean("score_sum", "n").alias("reference_mean_score")))
    weekly = (cells.groupBy("model_version", "week_start", "bin")
              .agg(F.sum("n").alias("n"), F.sum("score_sum").alias("score_sum"))
              .groupBy("model_version", "week_start")
              .agg(F.collect_list(F.struct("bin", "n")).alias("_wc"),
                   F.sum("n").alias("n"), _mean("score_sum", "n").alias("mean_score")))
    both = weekly.join(ref, "model_version")
    a, e = _shares(_dense(F.col("_wc"), bins), bins), _shares(_dense(F.col("_rc"), bins), bins)
    terms = F.zip_with(a, e, lambda x, y: (x - y) * F.log(x / y))
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)
    return both.select("model_version", "week_start", "reference_month", "n", "mean_score",
                       "reference_mean_score", psi.alias("psi"),
                       (psi >= F.lit(alert_at)).alias("drifted"))
