"""Load and store jobs: ingest, metric files, feature store, baseline history, PII."""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.scoring import BASELINE_COEFFICIENTS, baseline_score, stable_id
from retentio.operators import erasure, pii
from retentio.operators.conformance import OUTPUT_TABLES, Declaration, check_table
from retentio.operators.features import attach_behaviour_features, attach_payment_features
from retentio.operators.spine import DEFAULT_FEATURE_DATES, label_dates, live_spine
from retentio.operators.state import merge_state
from retentio.plans.prepare import feature_table
from retentio.session import fresh_work_path
from retentio.sources import csv as C
from retentio.sources import ingest as I
from retentio.sources.csv_import import import_csv, imported
from retentio.sources.dated import read_dates, write_dates
from retentio.sources.snapshots import append_new, path_exists, stored, stored_rows, write_version
from retentio.sources.tables import SCHEMAS, Tables, read_table, table_path


def payments_ingest(spark: SparkSession, base: str, path: str | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    path = path or fresh_work_path(spark, "payments")
    quarantine_path = quarantine_path or fresh_work_path(spark, "payments_quarantine")
    return I.ingest_payments(spark, Tables(spark, base).payments, path, quarantine_path)


def plan_changes_ingest(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    path = path or fresh_work_path(spark, "plan_changes")
    return I.ingest_plan_changes(spark, Tables(spark, base).plan_changes, path)


def web_logs_ingest(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    path = path or fresh_work_path(spark, "web_logs")
    return I.ingest_web_logs(spark, Tables(spark, base).web_logs, path)


def metric_upload_rejects(spark: SparkSession, base: str) -> DataFrame:
    return C.metric_rejects(Tables(spark, base).metric_uploads)


METRIC_FIELDS = ["src_file", "line_no", "user_id", "prod_id", "score", "risk_level", "model_version",
                 "scored_at"]


def metrics_csv_load(spark: SparkSession, files: str | Sequence[str], table_root: str | None = None,
                     quarantine_root: str | None = None) -> DataFrame:
    """Load headed CSV files of daily metrics (columns ``METRIC_FIELDS``).

    Bad lines go, whole and with a reason, to a new version of the quarantine
    table, so a reload doubles nothing.  The current-score table is published as
    one new committed version, which is returned.
    """
    lines = C.read_headed_csv(spark, files, METRIC_FIELDS).withColumn(
        "line_no", F.col("line_no").try_cast("bigint"))
    table_root = table_root or fresh_work_path(spark, "user_metrics")
    quarantine_root = quarantine_root or fresh_work_path(spark, "metric_rejects")
    ragged = F.when(F.col("_corrupt_record").isNotNull(), "fields")
    lines = stored(lines.withColumn("reason", F.coalesce(C.reject_reason(lines), ragged)), "metric_lines")
    write_version(spark, lines.where("reason is not null"), quarantine_root)
    valid = C.valid_metrics(lines.where("reason is null").drop("reason"))
    return spark.read.parquet(write_version(spark, valid, table_root))


def score_history_csv_import(spark: SparkSession, files: str | Sequence[str], root: str | None = None) -> DataFrame:
    """Import score history exported as headed CSV files, and return the whole typed table.

    A file that breaks the table's columns, types or ids leaves no row in it.
    """
    root = root or fresh_work_path(spark, "imported_history")
    import_csv(spark, files, root, SCHEMAS["scored_events"])
    return imported(spark, root, SCHEMAS["scored_events"])


def feature_store_write(spark: SparkSession, base: str,
                        dates: Sequence[dt.date] = DEFAULT_FEATURE_DATES,
                        store: str | None = None) -> DataFrame:
    """Write the feature table for ``dates`` into a store by feature_date, replacing only
    those dates, all in one step, and read back what was written."""
    store = store or fresh_work_path(spark, "feature_store")
    feats, built = feature_table(spark, base, dates), label_dates(dates)
    write_dates(feats, store, "feature_date", built)
    back = read_dates(spark, store, "feature_date", feats.schema, built)
    return back.select("sbsc_id", "feature_date", "label", "fail_cnt_14d", "succ_cnt_30d",
                       "cancel_page_visit_14d", "switch_cnt_30d")


DEFAULT_RUN_AT = dt.datetime(2027, 1, 1)


def output_table_conformance(spark: SparkSession, base: str, declared: Mapping[str, Declaration] = OUTPUT_TABLES,
                             root: str | None = None, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Check each declared table, and count the rows that break each of its rules.

    The typed rows that break none go to ``root``/<table>/rows, and every offending row
    with its rule to ``root``/<table>/offending, each as a new version.
    """
    root = root or fresh_work_path(spark, "conformance")
    tables = {name: read_table(spark, base, name) for name in declared}
    counts = []
    for name, rules in declared.items():
        fits, offending = check_table(tables, name, rules, run_at)
        write_version(spark, fits, f"{root}/{name}/rows")
        kept = spark.read.parquet(write_version(spark, offending, f"{root}/{name}/offending"))
        counts.append(kept.groupBy(F.lit(name).alias("table_name"), "rule").agg(F.count("*").alias("n_rows")))
    return reduce(DataFrame.union, counts)


BASELINE_VERSION = "baseline-0"
BASELINE_DATE = dt.date(2026, 12, 2)
HISTORY_COLUMNS = ["id", "sbsc_id", "user_id", "prod_id", "event_type", "feature_date", "score",
                   "threshold", "model_version", "explanation", "scored_at"]


def baseline_scores(spark: SparkSession, base: str, feature_date: dt.date = BASELINE_DATE,
                    run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Fixed-formula scores of every subscription live on ``feature_date``."""
    t = Tables(spark, base)
    spine = live_spine(merge_state(t.subscriptions), [feature_date]).select(
        "sbsc_id", "feature_date", "user_id", "prod_id")
    s = attach_payment_features(spine, t.payments, [feature_date])
    s = attach_behaviour_features(s, t.web_logs, [feature_date])
    v, f, q = (F.col("cancel_page_visit_14d"), F.col("fail_cnt_14d"),
               F.col("cancel_keyword_search_14d"))
    terms = F.array(*[F.struct((-F.lit(coef) * F.col(name).cast("double")).alias("k"),
                               F.lit(name).alias("name"),
                               (F.lit(coef) * F.col(name).cast("double")).alias("contribution"))
                      for name, coef in BASELINE_COEFFICIENTS.items()])
    factors = F.transform(F.array_sort(terms), lambda x: F.struct(
        x["name"].alias("name"), x["contribution"].alias("contribution")))
    explanation = F.to_json(F.struct(factors.alias("top_factors")))
    return s.select(
        stable_id(F.lit(BASELINE_VERSION), F.col("sbsc_id"), F.col("feature_date")).alias("id"),
        "sbsc_id", "user_id", "prod_id", F.lit("daily_batch").alias("event_type"),
        "feature_date", baseline_score(v, f, q).alias("score"),
        F.lit(0.7).cast("decimal(5,4)").alias("threshold"),
        F.lit(BASELINE_VERSION).alias("model_version"), explanation.alias("explanation"),
        F.lit(run_at).cast("timestamp").alias("scored_at"))


def baseline_scored_events(spark: SparkSession, base: str, feature_date: dt.date = BASELINE_DATE,
                           run_at: dt.datetime = DEFAULT_RUN_AT,
                           history_path: str | None = None) -> DataFrame:
    """Score a date with the baseline formula and append it once to a score history."""
    t = Tables(spark, base)
    if history_path is None:
        history_path = fresh_work_path(spark, "score_history")
        t.scored_events.withColumn("sbsc_id", F.lit(None).cast("bigint")) \
            .select(*HISTORY_COLUMNS).write.parquet(history_path)
    rows = stored(baseline_scores(spark, base, feature_date, run_at), "baseline_scores")
    key = ["sbsc_id", "feature_date", "model_version"]
    append_new(spark, rows, history_path, key)
    return stored_rows(spark.read.parquet(history_path), rows, key).select(*HISTORY_COLUMNS)


def subscriber_pii_protect(spark: SparkSession, base: str, key: bytes,
                           path: str | None = None) -> DataFrame:
    """Encrypt personal data, verify the round trip, write and return the protected table.

    ``key`` holds 256 bits.  Keep it: without it the table cannot be read again.
    """
    subs = Tables(spark, base).subscribers
    protected = pii.protect(subs, key)
    path = path or fresh_work_path(spark, "subscribers_protected")
    protected.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    bad = pii.round_trip_failures(subs, stored, key).count()
    if bad:
        raise RuntimeError(f"{bad} rows failed the decryption round trip")
    return stored


def personal_data_erasure(spark: SparkSession, base: str, users: DataFrame | None = None, key: bytes | None = None,
                          root: str | None = None, ended_by: dt.date = dt.date(2026, 9, 30)) -> DataFrame:
    """Write copies of all tables from which users are erased, and count the changed rows.

    ``users`` (user_id) are by default those whose last subscription ended by ``ended_by``.
    ``root`` becomes a table folder like ``base``.  To go on after a stop, pass the same
    ``root`` and ``key``: finished tables are kept.  Then throw the key away.
    """
    root, t = root or fresh_work_path(spark, "erased"), Tables(spark, base)
    users = users if users is not None else erasure.ended_users(merge_state(t.subscriptions), ended_by)
    erased = stored(erasure.new_ids(users, key or secrets.token_bytes(32)), "erased_users")
    counts = []
    for name in (*erasure.DELETED, *erasure.RENAMED):
        delete, path = name in erasure.DELETED, table_path(root, name)
        marked = erasure.mark(read_table(spark, base, name), erased)
        if not path_exists(spark, f"{path}/_SUCCESS"):
            erasure.erase(marked, delete).write.mode("overwrite").parquet(path)
        left = read_table(spark, root, name)
        if not erasure.mark(left, erased).where("new_id is not null").isEmpty():
            raise RuntimeError(f"erased users are left in {name}")
        hit = marked.where("new_id is not null").count()
        counts.append((name, hit if delete else 0, 0 if delete else hit, left.count()))
    return spark.createDataFrame(counts, "table_name string, n_deleted bigint, n_replaced bigint, n_left bigint")
