"""Point-in-time grain: live subscriptions per feature date, labels, splits.

Feature dates are a short parameter list, so instead of joining subscriptions
to a dates table (a theta join) each state row carries the array of dates and
keeps the ones it is live on: one ``explode(filter(...))``, no join, no
shuffle beyond the state reduction.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATA_END = dt.date(2026, 12, 31)
DEFAULT_HORIZON = 7
DEFAULT_VAL_FROM = dt.date(2026, 10, 28)
DEFAULT_TEST_FROM = dt.date(2026, 11, 25)


def every_nth_day(first: dt.date, last: dt.date, step: int = 7) -> list[dt.date]:
    out, d = [], first
    while d <= last:
        out.append(d)
        d += dt.timedelta(days=step)
    return out


DEFAULT_FEATURE_DATES = every_nth_day(dt.date(2026, 8, 5), dt.date(2026, 12, 23))


def dates_array(dates: Sequence[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in sorted(set(dates))])


def live_spine(state: DataFrame, dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES,
               keep: Sequence[str] = ()) -> DataFrame:
    """One row per (sbsc_id, feature_date) where the subscription is live, with the columns ``keep``.

    Live on F: ``start_dt <= F`` and the end date is NULL or after F.
    """
    start, end = F.col("start_dt"), F.col("sbsc_end_dt")
    live_dates = F.filter(dates_array(dates), lambda d: (start <= d) & (end.isNull() | (end > d)))
    return state.select(
        "sbsc_id", F.explode(live_dates).alias("feature_date"),
        "user_id", "prod_id", "start_dt", "sbsc_end_dt", *keep)


def label_dates(dates: Sequence[dt.date], horizon: int = DEFAULT_HORIZON,
                data_end: dt.date = DATA_END) -> list[dt.date]:
    """Feature dates whose label horizon ends within the data."""
    return [d for d in dates if d + dt.timedelta(days=horizon) <= data_end]


def churn_label(horizon: int = DEFAULT_HORIZON) -> Column:
    """1 when the subscription of a live row ends 1..horizon days after the feature date, else 0."""
    gap = F.date_diff(F.col("sbsc_end_dt"), F.col("feature_date"))
    return F.when(gap.between(1, horizon), 1).otherwise(0).cast("int").alias("label")


def churn_labels(state: DataFrame, dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES,
                 horizon: int = DEFAULT_HORIZON, data_end: dt.date = DATA_END) -> DataFrame:
    """Label 1 when a live subscription ends 1..horizon days after the feature date."""
    spine = live_spine(state, label_dates(dates, horizon, data_end))
    return spine.select("sbsc_id", "feature_date", "user_id", "prod_id", churn_label(horizon))


def split_column(feature_date: Column, horizon: int = DEFAULT_HORIZON,
                 val_from: dt.date = DEFAULT_VAL_FROM,
                 test_from: dt.date = DEFAULT_TEST_FROM) -> Column:
    """'train', 'validation', 'test', or NULL when the horizon crosses a split start."""
    horizon_end = F.date_add(feature_date, horizon)
    return (F.when(horizon_end < F.lit(val_from), "train")
            .when((feature_date >= F.lit(val_from)) & (horizon_end < F.lit(test_from)), "validation")
            .when(feature_date >= F.lit(test_from), "test"))


def time_split(labels: DataFrame, horizon: int = DEFAULT_HORIZON,
               val_from: dt.date = DEFAULT_VAL_FROM,
               test_from: dt.date = DEFAULT_TEST_FROM) -> DataFrame:
    """Chronological train/validation/test split without label leakage."""
    split = split_column(F.col("feature_date"), horizon, val_from, test_from)
    return labels.withColumn("split", split).where(F.col("split").isNotNull())
