"""Streaming ingest, behaviour counts, request scoring and subscription state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentio.functions.scoring import DEFAULT_HIGH, stable_id
from retentio.functions.text import page_path
from retentio.operators import behaviour as B
from retentio.operators.asof import asof_backward
from retentio.operators.clean import CANCEL_PAGE, behaviour_flags
from retentio.operators.scores import serve_requests
from retentio.operators.state import STATE_COLUMNS, merge_state
from retentio.session import fresh_work_path
from retentio.sources.ingest import clean_web_logs, touched_rows, write_partitions
from retentio.sources.snapshots import path_exists, stored

STATE_BUCKETS = 64


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def _append_absent(spark: SparkSession, rows: DataFrame, path: str, key: str,
                   partition_col: str) -> None:
    """Append rows whose key is absent from the table, looking only at touched partitions."""
    rows = rows.dropDuplicates([key])
    if path_exists(spark, path):
        rows = rows.join(touched_rows(spark.read.parquet(path), rows, partition_col).select(key), key, "left_anti")
    rows.write.mode("append").partitionBy(partition_col).parquet(path)


# ----------------------------------------------------------------------------- web logs

def web_logs_ingest_stream(stream: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Normalise arriving logs and add each log_id once to a table partitioned by event date."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, _batch_id: int) -> None:
        _append_absent(spark, clean_web_logs(batch), sink, "log_id", "event_date")

    return _start(stream, handle, checkpoint, available_now)


# ----------------------------------------------------------------------------- behaviour

def behaviour_stream(stream: DataFrame, flags_sink: str, daily_sink: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep per-user daily cancel-intent counts current from arriving logs.

    Each micro-batch adds its flagged logs (once per log_id) to a log table,
    then recomputes the daily counts of just the touched days from that table
    and swaps those day partitions in.  Counts are therefore a function of the
    stored logs, so a replayed batch or a restart cannot double count, and a
    late row simply refreshes its own day.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, _batch_id: int) -> None:
        flags = behaviour_flags(batch).select("log_id", "user_key", "day", "is_cancel_visit",
                                              "is_faq_cancel", "is_cancel_search")
        flags = flags.persist()
        try:
            if flags.isEmpty():
                return
            _append_absent(spark, flags, flags_sink, "log_id", "day")
            stored = touched_rows(spark.read.parquet(flags_sink), flags, "day")
            staging = fresh_work_path(spark, "behaviour_staging")
            B.daily_counts(stored).write.partitionBy("day").parquet(staging)
            write_partitions(spark.read.parquet(staging), daily_sink, "day")
        finally:
            flags.unpersist()

    return _start(stream, handle, checkpoint, available_now)


def behaviour_table(spark: SparkSession, daily_sink: str) -> DataFrame:
    """Daily counts with their 14-day totals, as of the last processed micro-batch."""
    daily = spark.read.parquet(daily_sink)
    nonzero = daily.where((F.col("cancel_page_visit") > 0) | (F.col("faq_cancel_views") > 0)
                          | (F.col("cancel_keyword_search") > 0))
    return B.rolling_totals(nonzero).select(
        "user_id", "day", *B.COUNTS, *[f"{c}_14d" for c in B.COUNTS])


# ----------------------------------------------------------------------------- scoring

def _bucket(user: Column | str) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(STATE_BUCKETS)).cast("int")


def by_user(history: DataFrame, user_col: str, name: str) -> DataFrame:
    """``history`` stored in hash buckets of its users, so that a batch reads only those it needs."""
    spark, path = history.sparkSession, fresh_work_path(history.sparkSession, name)
    keyed = history.withColumn("bucket", _bucket(user_col))
    keyed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
    return spark.read.schema(keyed.schema).parquet(path)


def score_stream(stream: DataFrame, events: DataFrame, sink: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Answer arriving score requests from the score history, once per request_id.

    The history is filed by user when the stream starts, and the answers by the date of
    the request.  A batch reads only the users and dates it holds.
    """
    spark = stream.sparkSession
    history = by_user(events, "user_id", "score_history_by_user")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        reqs = batch.dropDuplicates(["request_id"]).withColumn("request_date", F.to_date("requested_at"))
        reqs = reqs.withColumn("bucket", _bucket("user_id")).persist()
        try:
            fresh = reqs
            if path_exists(spark, sink):
                answered = touched_rows(spark.read.parquet(sink), reqs, "request_date").select("request_id")
                fresh = reqs.join(answered, "request_id", "left_anti")
            known = touched_rows(history, reqs, "bucket").join(reqs.select("user_id").distinct(), "user_id", "left_semi")
            answers = serve_requests(fresh, known).select(
                "request_id", "event_id", "model_version", "score", "risk_level", "top_factors",
                F.to_date("requested_at").alias("request_date"))
            answers.write.mode("append").partitionBy("request_date").parquet(sink)
        finally:
            reqs.unpersist()

    return _start(stream, handle, checkpoint, available_now)


# ----------------------------------------------------------------------------- coupons

TRIGGER = "cancel_page"
_TRIGGER_PAYLOAD = "trigger string, log_id bigint, score decimal(5,4)"


def high_risk_histories(events: DataFrame, high_from: float) -> DataFrame:
    """All scores of the users and products that ever had a high one, users lower-cased."""
    scores = events.where(F.col("score").isNotNull()).select(
        F.lower("user_id").alias("user_key"), "prod_id", "scored_at", F.col("id").alias("event_id"), "score")
    ever = scores.where(F.col("score") >= high_from).select("user_key", "prod_id").distinct()
    return scores.join(ever, ["user_key", "prod_id"], "left_semi")


def qualifying_visits(visits: DataFrame, history: DataFrame, high_from: float) -> DataFrame:
    """Per user and month, one visit at which a product's latest score was high, with that score."""
    products = history.select("user_key", "prod_id").distinct()
    scored = asof_backward(visits.join(products, "user_key"), history, ["user_key", "prod_id"], "event_ts", "scored_at",
                           "event_id", ["event_id", "score"])
    first = F.min(F.struct("event_ts", "log_id", "prod_id", "event_id", "score")).alias("v")
    return scored.where(F.col("score") >= high_from).groupBy("user_key", "month").agg(first).select("user_key", "month", "v.*")


def coupon_trigger_stream(stream: DataFrame, events: DataFrame, log_path: str, checkpoint: str,
                          high_from: float = DEFAULT_HIGH, available_now: bool = True) -> StreamingQuery:
    """Issue a coupon when a high-risk subscriber visits the cancel page, one per user and month.

    A visit counts if, at its time, the user's latest score for any product was at least
    ``high_from``.  The coupon is appended to the action log at ``log_path``, dated by the
    visit.  A month in which the log holds an issued coupon of the user gets none, so
    late, repeated and reordered rows and restarts never change who gets one in which month.
    """
    spark = stream.sparkSession
    history = by_user(high_risk_histories(events, high_from), "user_key", "high_risk_by_user")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        visits = batch.where(F.col("user_id").isNotNull() & (page_path("page") == CANCEL_PAGE)).select(
            "log_id", F.lower("user_id").alias("user_key"), "event_ts", F.trunc("event_ts", "month").alias("month")
        ).distinct().withColumn("bucket", _bucket("user_key")).persist()
        try:
            months = [r[0] for r in visits.select("month").distinct().collect()]
            if not months:
                return
            log = spark.read.parquet(log_path)
            # Only the span of the batch's months is read from the log.
            issued = log.where((F.col("created_at") >= F.lit(min(months))) & (F.col("created_at") < F.add_months(F.lit(max(months)), 1))
                               & (F.col("action_type") == "coupon") & (F.col("result") == "issued")).select(
                F.lower("user_id").alias("user_key"), F.trunc("created_at", "month").alias("month"))
            open_ = visits.join(issued, ["user_key", "month"], "left_anti").drop("bucket")
            known = touched_rows(history, visits, "bucket").drop("bucket").join(
                visits.select("user_key").distinct(), "user_key", "left_semi")
            payload = F.to_json(F.struct(F.lit(TRIGGER).alias("trigger"), "log_id", "score"))
            coupons = qualifying_visits(open_, known, high_from).select(
                stable_id(F.lit(TRIGGER), F.col("user_key"), F.col("month")).alias("id"), F.col("user_key").alias("user_id"),
                "prod_id", F.lit("coupon").alias("action_type"), payload.alias("payload"), F.lit("issued").alias("result"),
                F.col("event_id").alias("related_event_id"), F.col("event_ts").alias("created_at"))
            # The rows depend on the log that they are appended to, so they are written down first.
            stored(coupons, "triggered_coupons").select(*log.columns).write.mode("append").parquet(log_path)
        finally:
            visits.unpersist()

    return _start(stream, handle, checkpoint, available_now)


def triggered_coupons(log: DataFrame) -> DataFrame:
    """The coupons of an action log that visits of the cancel page triggered."""
    rows = log.withColumn("p", F.from_json("payload", _TRIGGER_PAYLOAD)).where(F.col("p.trigger") == TRIGGER)
    return rows.select("user_id", F.trunc("created_at", "month").alias("month"), "p.log_id", "prod_id", "p.score")


# ----------------------------------------------------------------------------- state

def subscription_state_stream(stream: DataFrame, sink: str, checkpoint: str,
                              buckets: int = STATE_BUCKETS,
                              available_now: bool = True) -> StreamingQuery:
    """Upsert arriving subscription changes into a current-state table.

    The table is partitioned into ``buckets`` hash buckets of sbsc_id.  A
    micro-batch merges its rows with the stored rows of just the buckets it
    touches (the merge is a maximum under a total order, so older rows never
    win and replays change nothing), stages the result and swaps those
    buckets in.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select(*STATE_COLUMNS).withColumn(
            "bucket", F.pmod(F.xxhash64("sbsc_id"), F.lit(buckets)))
        if path_exists(spark, sink):
            stored = touched_rows(spark.read.parquet(sink), rows, "bucket")
            rows = rows.unionByName(stored.select(*STATE_COLUMNS, "bucket"))
        merged = merge_state(rows.drop("bucket")).withColumn(
            "bucket", F.pmod(F.xxhash64("sbsc_id"), F.lit(buckets)))
        staging = fresh_work_path(spark, "state_staging")
        merged.write.partitionBy("bucket").parquet(staging)
        write_partitions(spark.read.parquet(staging), sink, "bucket")

    return _start(stream, handle, checkpoint, available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, re-raising any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
