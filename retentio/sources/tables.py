"""Declared schemas of the retention tables and a reader that enforces them.

Reading with a declared schema means no inference pass over the data, stable
types across files, and a clear failure when a file does not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "products": (
        "prod_id string, prod_name string, category string, tier int, "
        "monthly_price decimal(10,2), billing_cycle string, launched_on date, retired_on date"
    ),
    "promotion_rules": (
        "rule_id int, priority int, risk_level string, min_score decimal(5,4), "
        "min_cancel_page_visits int, action string, coupon_id string, message_template string, "
        "active boolean, valid_from date, valid_to date"
    ),
    "kb_passages": (
        "passage_id bigint, kind string, lang string, title string, body string, "
        "embedding array<float>, updated_at timestamp"
    ),
    "subscribers": (
        "user_id string, full_name string, email string, phone string, birth_date date, "
        "country string, signup_at timestamp, marketing_opt_in boolean"
    ),
    "subscriptions": (
        "sbsc_id bigint, user_id string, prod_id string, status string, start_dt date, "
        "sbsc_end_dt date, channel string, updated_at timestamp"
    ),
    "payments": (
        "payment_id bigint, user_id string, prod_id string, paid_at timestamp, status string, "
        "amount decimal(12,2), coupon_amt decimal(12,2), pay_method string, fail_code string"
    ),
    "plan_changes": (
        "change_id bigint, user_id string, prod_id string, changed_at timestamp, "
        "from_tier int, to_tier int, reason string"
    ),
    "web_logs": (
        "log_id bigint, user_id string, session_id string, event_ts timestamp, "
        "received_at timestamp, page string, search_query string, prod_id string, "
        "device string, referrer string, user_agent string"
    ),
    "score_requests": (
        "request_id bigint, user_id string, prod_id string, requested_at timestamp, "
        "received_at timestamp, channel string"
    ),
    "scored_events": (
        "id bigint, user_id string, prod_id string, event_type string, feature_date date, "
        "score decimal(5,4), threshold decimal(5,4), model_version string, explanation string, "
        "scored_at timestamp"
    ),
    "action_log": (
        "id bigint, user_id string, prod_id string, action_type string, payload string, "
        "result string, related_event_id bigint, created_at timestamp"
    ),
    "metric_uploads": (
        "src_file string, line_no int, user_id string, prod_id string, score string, "
        "risk_level string, model_version string, scored_at string"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
        "value double, props string"
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, base).payments``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
