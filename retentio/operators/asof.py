"""Backward as-of join: for each left row, the latest right row at or before it.

Spark has no as-of join, and an equi-join on the key followed by a time
filter would pair every left row with every earlier right row of its key.
Instead:

1. per (key, time bucket) the last right row of that bucket is found (an
   aggregate);
2. a window over those summaries carries the last right row of any earlier
   bucket forward (one row per key and bucket, not per event);
3. both sides are unioned, and a window within (key, bucket) gives each left
   row the last right row so far in its bucket, falling back to the carried
   one.

Windows over raw rows are partitioned by (key, bucket), so a heavy key is
split by day, or by hour where a single key-day is itself too heavy for one
task; no left row is ever paired with more than one right row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_backward(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str,
                  right_ts: str, right_tiebreak: str, payload: list[str],
                  bucket: str = "day") -> DataFrame:
    """Every ``left`` row plus the ``payload`` columns of the latest ``right`` row of the
    same ``keys`` with ``right_ts <= left_ts`` (ties: larger ``right_tiebreak``).

    Left rows without a match keep NULL payload.  ``bucket`` ("day" or
    "hour") is the time slice that splits a key's raw rows across tasks; the
    result does not depend on it.
    """
    if bucket not in ("day", "hour"):
        raise ValueError(f"bucket must be 'day' or 'hour', not {bucket!r}")
    pay = F.struct(*[F.col(c) for c in payload])
    left_struct = F.struct(*[F.col(c) for c in left.columns])
    r = right.select(*keys, F.col(right_ts).alias("_ts"), F.lit(0).alias("_side"),
                     F.col(right_tiebreak).alias("_tb"), pay.alias("_pay"))
    r = r.withColumn("_day", F.date_trunc(bucket, "_ts"))
    l_side = left.select(*keys, F.col(left_ts).alias("_ts"), left_struct.alias("_left"))
    l_side = l_side.withColumn("_day", F.date_trunc(bucket, "_ts"))

    day_last = r.groupBy(*keys, "_day").agg(F.max(F.struct("_ts", "_tb", "_pay")).alias("_last"))
    timeline = (l_side.select(*keys, "_day").distinct()
                .join(day_last, keys + ["_day"], "full"))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    prev = timeline.select(*keys, "_day",
                           F.last("_last", ignorenulls=True).over(before).getField("_pay")
                           .alias("_prev"))

    null_left = F.lit(None).cast(l_side.schema["_left"].dataType)
    null_pay = F.lit(None).cast(r.schema["_pay"].dataType)
    both = (r.select(*keys, "_day", "_ts", "_side", "_tb", "_pay", null_left.alias("_left"))
            .unionByName(l_side.select(*keys, "_day", "_ts", F.lit(1).alias("_side"),
                                       F.lit(None).cast(r.schema["_tb"].dataType).alias("_tb"),
                                       null_pay.alias("_pay"), "_left")))
    so_far = (Window.partitionBy(*keys, "_day").orderBy("_ts", "_side", "_tb")
              .rowsBetween(Window.unboundedPreceding, 0))
    same_day = F.last(F.when(F.col("_side") == 0, F.col("_pay")), ignorenulls=True).over(so_far)
    lefts = (both.withColumn("_same", same_day).where(F.col("_side") == 1)
             .join(prev, keys + ["_day"], "left")
             .withColumn("_match", F.coalesce("_same", "_prev")))
    return lefts.select(*[F.col(f"_left.{c}").alias(c) for c in left.columns],
                        *[F.col(f"_match.{c}").alias(c) for c in payload])
