"""Tables stored by date, of which whole dates are replaced in one step.

Each write puts its dates into a new folder, partitioned by date.  A small index says
which folder holds each date; committing its next version switches readers over.  A
write that stops before this leaves every date as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.sources.snapshots import read_latest, write_version

_INDEX = "date date, run string, has_rows boolean"


def _index(spark: SparkSession, root: str) -> dict[dt.date, tuple[str, bool]]:
    index = read_latest(spark, f"{root}/index")
    return {r.date: (r.run, r.has_rows) for r in index.collect()} if index is not None else {}


def write_dates(df: DataFrame, root: str, date_col: str, dates: Sequence[dt.date]) -> None:
    """Replace ``dates`` by the rows of ``df``; a date without rows becomes empty.

    Rows of other dates raise before anything changes.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    folder = f"{root}/data/run={run}"
    df.hint("rebalance", date_col).write.partitionBy(date_col).parquet(folder)
    written = {r[0] for r in spark.read.schema(df.schema).parquet(folder).select(date_col).distinct().collect()}
    if not written <= set(dates):
        raise ValueError(f"rows of other dates than those to replace: {written - set(dates)}")
    index = _index(spark, root) | {d: (run, d in written) for d in dates}
    rows = [(d, *where) for d, where in sorted(index.items())]
    write_version(spark, spark.createDataFrame(rows, _INDEX).coalesce(1), f"{root}/index")


def read_dates(spark: SparkSession, root: str, date_col: str, schema, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """The stored rows, of all dates or of ``dates``; only their folders are read."""
    paths = [f"{root}/data/run={run}/{date_col}={d}" for d, (run, has_rows) in sorted(_index(spark, root).items())
             if has_rows and (dates is None or d in dates)]
    empty = spark.createDataFrame([], schema)
    if not paths:
        return empty
    return spark.read.schema(empty.schema).option("basePath", f"{root}/data").parquet(*paths).select(*empty.columns)
