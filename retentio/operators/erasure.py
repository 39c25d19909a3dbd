"""Erasing users from all tables: their own rows go, their history stays under new ids.

A user's new id is made from the old one and a secret key.  The same key gives the same
ids, so a stopped run can go on; once the key is gone, nothing leads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tables that lose the rows of erased users, and those that keep them under a new id.
DELETED = ("subscribers", "web_logs", "score_requests", "metric_uploads")
RENAMED = ("subscriptions", "payments", "plan_changes", "scored_events", "action_log")


def user_key(user_id: Column | str) -> Column:
    """How user ids are compared: without case and outer blanks."""
    return F.lower(F.trim(user_id))


def new_ids(users: DataFrame, key: bytes) -> DataFrame:
    """(user_key, new_id) for each different ``user_id`` of ``users``; the ids look like random UUIDs."""
    # Looked up at run time, so that no plan or event log shows the key.
    secret = users.sparkSession.createDataFrame([(bytearray(key),)], "secret binary").scalar()
    h = F.sha2(F.concat(secret, F.encode("user_key", "UTF-8"), secret), 256)
    parts = [F.substr(h, F.lit(a), F.lit(n)) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    new_id = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-4"), parts[2], F.lit("-a"), parts[3], F.lit("-"), parts[4])
    return users.select(user_key("user_id").alias("user_key")).where("user_key is not null").distinct().withColumn("new_id", new_id)


def ended_users(state: DataFrame, by) -> DataFrame:
    """Users all of whose subscriptions ended on or before ``by``."""
    over = F.coalesce(F.col("sbsc_end_dt") <= F.lit(by), F.lit(False))
    return state.groupBy(user_key("user_id").alias("user_id")).agg(F.bool_and(over).alias("over")).where("over").select("user_id")


def mark(table: DataFrame, erased: DataFrame) -> DataFrame:
    """``row`` (the row as it is) and ``new_id`` (NULL for users who stay)."""
    rows = table.select(F.struct("*").alias("row"), user_key("user_id").alias("user_key"))
    return rows.join(erased, "user_key", "left").select("row", "new_id")


def erase(marked: DataFrame, delete: bool) -> DataFrame:
    """The table without the rows of erased users, or with their new ids."""
    if delete:
        return marked.where("new_id is null").select("row.*")
    return marked.select(F.col("row").withField("user_id", F.coalesce("new_id", "row.user_id")).alias("row")).select("row.*")
