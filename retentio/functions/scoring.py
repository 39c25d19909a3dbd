"""Score expressions: risk levels, logistic function, baseline score, ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_HIGH = 0.70
DEFAULT_MEDIUM = 0.40

# Coefficients of the fixed baseline churn score:
# score = sigmoid(-3 + 2.0 * cancel_page_visit_14d + 0.2 * fail_cnt_14d
#                 + 0.3 * cancel_keyword_search_14d)
BASELINE_INTERCEPT = -3.0
BASELINE_COEFFICIENTS = {
    "cancel_page_visit_14d": 2.0,
    "fail_cnt_14d": 0.2,
    "cancel_keyword_search_14d": 0.3,
}


def risk_level(score: Column | str, high_from: float = DEFAULT_HIGH,
               medium_from: float = DEFAULT_MEDIUM) -> Column:
    """'high', 'medium' or 'low' by fixed score bands (NULL score gives NULL)."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s >= F.lit(high_from), "high")
            .when(s >= F.lit(medium_from), "medium")
            .otherwise("low"))


def sigmoid(x: Column) -> Column:
    """Logistic function, overflow-safe for large negative inputs."""
    return F.when(x >= 0, 1.0 / (1.0 + F.exp(-x))).otherwise(F.exp(x) / (1.0 + F.exp(x)))


def baseline_logit(visits: Column, fails: Column, searches: Column) -> Column:
    c = BASELINE_COEFFICIENTS
    return (F.lit(BASELINE_INTERCEPT) + c["cancel_page_visit_14d"] * visits.cast("double")
            + c["fail_cnt_14d"] * fails.cast("double")
            + c["cancel_keyword_search_14d"] * searches.cast("double"))


def baseline_score(visits: Column, fails: Column, searches: Column) -> Column:
    """Fixed baseline churn score rounded to 4 decimals, as decimal(5,4)."""
    p = 1.0 / (1.0 + F.exp(-baseline_logit(visits, fails, searches)))
    return F.round(p, 4).cast("decimal(5,4)")


#: Ids made from hashes start here; counted ids stay below.
HASHED_IDS_FROM = 2**62


def stable_id(*cols: Column) -> Column:
    """Deterministic positive bigint id from a natural key.

    The id is a 62-bit hash placed at or above 2**62, so it never meets the
    small sequential ids of existing history rows and is the same on rerun.
    """
    h = F.xxhash64(*cols)
    return (h.bitwiseAND(F.lit(HASHED_IDS_FROM - 1)).bitwiseOR(F.lit(HASHED_IDS_FROM)))
