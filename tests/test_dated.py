"""Tables of which whole dates are replaced in one step."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retentio.session import fresh_work_path
from retentio.sources import dated
from retentio.sources.snapshots import write_version

A, B, C = (dt.date(2026, 8, d) for d in (5, 12, 19))
SCHEMA = "day date, n int"


def rows(spark, root, *dates):
    return sorted(tuple(r) for r in dated.read_dates(spark, root, "day", SCHEMA, *dates).collect())


def test_dates_are_replaced_whole_and_may_become_empty(spark):
    root = fresh_work_path(spark, "dated")
    assert rows(spark, root) == []
    dated.write_dates(spark.createDataFrame([(A, 1), (A, 2), (B, 3)], SCHEMA), root, "day", [A, B])
    dated.write_dates(spark.createDataFrame([(C, 5)], SCHEMA), root, "day", [B, C])
    assert rows(spark, root) == [(A, 1), (A, 2), (C, 5)] and rows(spark, root, [B, C]) == [(C, 5)]
    dated.write_dates(spark.createDataFrame([], SCHEMA), root, "day", [A, C])
    assert rows(spark, root) == []


def test_a_stopped_write_changes_nothing(spark, monkeypatch):
    root = fresh_work_path(spark, "dated")
    dated.write_dates(spark.createDataFrame([(A, 1), (B, 2)], SCHEMA), root, "day", [A, B])
    fails = spark.createDataFrame([(A, 7), (B, 8)], SCHEMA).withColumn(
        "n", F.when(F.col("day") == B, F.raise_error(F.lit("stopped")).cast("int")).otherwise(F.col("n")))
    with pytest.raises(Exception, match="stopped"):
        dated.write_dates(fails, root, "day", [A, B])
    assert rows(spark, root) == [(A, 1), (B, 2)]

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(dated, "write_version", stop)  # all rows are there, but not the index
    with pytest.raises(KeyboardInterrupt):
        dated.write_dates(spark.createDataFrame([(A, 7)], SCHEMA), root, "day", [A, B])
    assert rows(spark, root) == [(A, 1), (B, 2)]
    monkeypatch.setattr(dated, "write_version", write_version)
    with pytest.raises(ValueError):
        dated.write_dates(spark.createDataFrame([(C, 7)], SCHEMA), root, "day", [A])
    assert rows(spark, root) == [(A, 1), (B, 2)]
