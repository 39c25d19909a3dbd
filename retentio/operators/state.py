"""Current state of subscriptions from their change feed.

The feed holds one row per change.  The state of a subscription is its row
with the latest ``updated_at``; among distinct rows at that time the one with
an end date wins, then the larger status text.  The reduction is a single
``groupBy(sbsc_id)`` of ``max(struct(order keys, payload))``, so Spark combines
it map-side and never sorts a whole subscription's history in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.text import norm_status

STATE_COLUMNS = ["sbsc_id", "user_id", "prod_id", "status", "start_dt", "sbsc_end_dt",
                 "channel", "updated_at"]


def _order_struct(df: DataFrame):
    status = norm_status("status")
    return F.struct(
        F.col("updated_at").alias("o_ts"),
        F.col("sbsc_end_dt").isNotNull().alias("o_has_end"),
        F.coalesce(status, F.lit("")).alias("o_status"),
        F.coalesce(F.col("status"), F.lit("")).alias("o_raw_status"),
        # Remaining fields only make the order total; NULL sorts lowest.
        F.col("sbsc_end_dt").alias("o_end"),
        F.col("start_dt").alias("o_start"),
        F.col("channel").alias("o_channel"),
        F.col("user_id").alias("o_user"),
        F.col("prod_id").alias("o_prod"),
    )


def merge_state(changes: DataFrame, with_change_count: bool = False) -> DataFrame:
    """One current-state row per ``sbsc_id`` from a subscription change feed.

    ``status`` is trimmed and lower-cased.  With ``with_change_count`` the
    result carries ``n_changes``, the number of distinct feed rows of the
    subscription (exact repeats count once).
    """
    payload = F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "sbsc_id"])
    keyed = changes.select("sbsc_id", _order_struct(changes).alias("o"), payload.alias("p"))
    aggs = [F.max(F.struct("o", "p")).alias("m")]
    if with_change_count:
        # ``p`` holds every column but the key, so its distinct count is the
        # number of distinct feed rows of the subscription.
        aggs.append(F.count_distinct(F.col("p")).alias("n_changes"))
    out = keyed.groupBy("sbsc_id").agg(*aggs)
    cols = [F.col("sbsc_id")] + [
        (norm_status(F.col("m.p.status")) if c == "status" else F.col(f"m.p.{c}")).alias(c)
        for c in STATE_COLUMNS if c != "sbsc_id"
    ]
    if with_change_count:
        cols.append(F.col("n_changes"))
    return out.select(*cols)


def state_as_of(changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """State of every subscription as known at ``as_of`` (rows after it ignored)."""
    known = changes.where(F.col("updated_at") <= F.lit(as_of))
    return merge_state(known).drop("channel")


def upsert_state(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of feed rows into a current-state table.

    Because the state is a maximum under a total order, merging a prefix and
    then the rest equals merging everything at once, and replaying a batch
    changes nothing.
    """
    cols = [c for c in STATE_COLUMNS]
    return merge_state(current.select(*cols).unionByName(batch.select(*cols)))
