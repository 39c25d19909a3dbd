"""Observed churn probabilities of scores, never falling as the score rises."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pooled_rates(counts: pd.DataFrame) -> pd.DataFrame:
    """Isotonic regression of (score, n, ended) rows: neighbours that fall are merged until none does."""
    counts = counts.sort_values("score", ignore_index=True)
    pools: list[list[int]] = []  # rows, n, ended
    for n, ended in zip(counts["n"].tolist(), counts["ended"].tolist()):
        pools.append([1, n, ended])
        # Compared as products of whole numbers, so equal rates are merged exactly.
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    counts["calibrated"] = [ended / n for rows, n, ended in pools for _ in range(rows)]
    return counts


def calibrate(backtest: DataFrame) -> DataFrame:
    """Per model version and distinct score: n, ended and the calibrated probability.

    Scores have four decimals, so a version has at most 10,001 rows once they are
    counted, however many scores it gave.
    """
    counts = backtest.groupBy("model_version", "score").agg(F.count("*").alias("n"), F.sum("label").alias("ended"))
    return counts.groupBy("model_version").applyInPandas(
        pooled_rates, "model_version string, score decimal(5,4), n long, ended long, calibrated double")
