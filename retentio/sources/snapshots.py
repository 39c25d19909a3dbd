"""Versioned Parquet tables and idempotent appends on any Hadoop file system.

A snapshot table is a folder of versions ``v=000001``, ``v=000002`` ...  Each
version is one Spark write, and Spark's commit writes ``_SUCCESS`` only after
every task's files are in place, so readers that take the newest version with
``_SUCCESS`` see a load entirely or not at all, and a writer never overwrites
the version it reads from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.functions.scoring import stable_id
from retentio.session import checkpoint_root, fresh_work_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    For results that several later steps read: they are computed once, and a
    lost executor does not bring the computation back.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:06d}"


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    versions = committed_versions(spark, root)
    return spark.read.parquet(version_path(root, versions[-1])) if versions else None


def read_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """All committed versions together, for tables to which each version adds rows."""
    versions = committed_versions(spark, root)
    return spark.read.parquet(*(version_path(root, v) for v in versions)) if versions else None


def write_version(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the snapshot table at ``root``."""
    versions = committed_versions(spark, root)
    target = version_path(root, (versions[-1] + 1) if versions else 1)
    df.write.mode("errorifexists").parquet(target)
    return target


#: How many ids a row can get, should other rows already hold its first ones.
ID_TRIES = 4


def possible_ids(first: Column) -> Column:
    """The ids a row may be stored under: its preferred one, then hashes of it."""
    return F.array(first, *[stable_id(first, F.lit(n)) for n in range(1, ID_TRIES)])


def _same_row(key: Sequence[str]) -> Column:
    """A stored row ``t`` is row ``r`` if their natural keys agree and the id is one of r's."""
    same = F.array_contains("r._ids", F.col("t.id"))
    for c in key:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"r.{c}"))
    return same


def stored_rows(table: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of ``table`` that ``append_new`` stored for ``rows``, in this run or an earlier one."""
    mine = rows.select(*key, possible_ids(F.col("id")).alias("_ids"))
    return table.alias("t").join(mine.alias("r"), _same_row(key), "left_semi")


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str]) -> int:
    """Append the rows that the table at ``path`` lacks, each under an ``id`` of its own.

    ``id`` holds each row's preferred id, a hash of what the row stands for.  Rows
    stored before are recognised by their natural key together with the id, so a
    replay appends nothing.  Where another row holds the preferred id, the next
    possible id is taken: no row is lost to equal hashes.  All new rows are written
    at once.  Returns their number.
    """
    checkpoint_root(spark)
    left = rows.dropDuplicates([*key, "id"]).withColumn("_ids", possible_ids(F.col("id")))
    taken = left.select("id").limit(0)
    if path_exists(spark, path):
        table = spark.read.parquet(path)
        left = left.alias("r").join(table.alias("t"), _same_row(key), "left_anti")
        taken = table.select("id")
    # The rows to append must not be recomputed from the table once it changes.
    left = left.checkpoint()
    placed = left.limit(0)
    first = Window.partitionBy("id").orderBy(*key)
    for n in range(ID_TRIES):
        held = taken.distinct().withColumn("_held", F.lit(True))
        tried = (left.withColumn("id", F.col("_ids")[n]).withColumn("_turn", F.row_number().over(first))
                 .join(held, "id", "left").withColumn("_free", F.col("_held").isNull() & (F.col("_turn") == 1))
                 .drop("_held", "_turn").checkpoint())
        free = tried.where("_free").drop("_free")
        placed, taken = placed.unionByName(free), taken.unionByName(free.select("id"))
        left = tried.where("not _free").drop("_free")
        if left.isEmpty():
            break
    else:
        raise RuntimeError(f"other rows hold all {ID_TRIES} possible ids of a row")
    count = placed.count()
    if count:
        placed.select(*rows.columns).write.mode("append").parquet(path)
    return count
