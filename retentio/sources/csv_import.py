"""CSV files read by their own headers, and typed imports that take a file whole or not at all.

Files need not agree on their columns or on the order of these.  The header line of
each file is looked up first; files with the same header are read together, so every
value keeps the name that its own file gives it.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType, TimestampType

from retentio.functions.scoring import HASHED_IDS_FROM
from retentio.sources.snapshots import read_versions, stored, write_version

DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_CORRUPT = "_corrupt_record"


def file_headers(spark: SparkSession, paths: str | Sequence[str]) -> dict[str, tuple[str, ...]]:
    """The column names that each file states in its first line that is not blank."""
    lines = spark.read.text([paths] if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value")
    first = lines.where("block = 0 and trim(value) <> ''").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    width = first.agg(F.max(F.length("header") - F.length(F.replace("header", F.lit(","), F.lit(""))))).first()[0]
    if width is None:
        return {}
    names = first.select("file", F.from_csv(F.regexp_replace("header", "^\ufeff", ""), F.lit(
        ", ".join(f"c{i} string" for i in range(width + 1))), {"escape": '"'}).alias("h"))
    return {r.file: tuple(r.h)[:_width(tuple(r.h))] for r in names.collect()}


def _width(names: tuple) -> int:
    return max((i + 1 for i, n in enumerate(names) if n is not None), default=0)


def read_by_header(spark: SparkSession, headers: dict[str, tuple[str, ...]], columns: Sequence[str],
                   multi_line: bool = True) -> DataFrame:
    """The rows of all files in ``headers``: ``columns`` as text, and ``_file``.

    A column that a file lacks is NULL there, as is an empty field.  ``_ragged`` marks
    rows with more or fewer fields than their header.  With ``multi_line``, quoted
    fields may hold line breaks, and each file is read by one task.
    """
    alike: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file, names in headers.items():
        alike[names].append(unquote(file))
    parts = []
    for names, files in sorted(alike.items()):
        fields = [f"c{i}" for i in range(len(names))]
        schema = StructType([StructField(c, StringType()) for c in [*fields, _CORRUPT]])
        rows = (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", multi_line)
                .option("columnNameOfCorruptRecord", _CORRUPT).csv(files))
        rows = rows.where(F.col(_CORRUPT).isNull() | F.col(_CORRUPT).rlike(r"\S"))  # a line of blanks is no row
        own = [F.nullif(fields[names.index(c)], F.lit("")) if c in names else F.lit(None).cast("string") for c in columns]
        parts.append(rows.select(F.col("_metadata.file_path").alias("_file"), F.col(_CORRUPT).isNotNull().alias("_ragged"),
                                 *(value.alias(c) for value, c in zip(own, columns))))
    empty = StructType([StructField("_file", StringType()), *(StructField(c, StringType()) for c in columns)])
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], empty).withColumn(
        "_ragged", F.lit(False)).select("_file", "_ragged", *columns)


def typed(text: Column, kind: DataType) -> Column:
    """The value that a text states, or NULL if it does not fit the type.

    Dates are yyyy-mm-dd.  Times follow ISO 8601 and are UTC unless they name an offset.
    """
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, DateType):
        return F.when(text.rlike(DATE_TEXT), text.try_cast(kind))
    if isinstance(kind, TimestampType):
        offset = F.regexp_replace(F.regexp_replace(text, r"([+-]\d{2})$", "$1:00"), r"([+-]\d{2})(\d{2})$", "$1:$2")
        zoned = F.when(text.rlike(r"(Z|:\d{2}(\.\d+)?[+-][\d:]+)$"), offset).otherwise(F.concat(text, F.lit("Z")))
        return F.when(text.rlike(TIME_TEXT), F.try_to_timestamp(zoned))
    return text.try_cast(kind)


def misfit(row: DataFrame, schema: StructType) -> Column:
    """The first column whose text does not fit its declared type, else NULL."""
    return F.coalesce(*(F.when(row[f.name].isNotNull() & typed(row[f.name], f.dataType).isNull(), f.name)
                        for f in schema), F.lit(None).cast("string"))


def _clashes(keys: DataFrame, known: DataFrame | None, key: str) -> dict[str, str]:
    """Files that repeat a key, hold a stored one, or share one with an earlier accepted file."""
    counts = stored(keys.where(F.col(key).isNotNull()).groupBy("_file", key).count(), "import_keys")
    bad = {r[0]: f"{key} repeats" for r in counts.where("count > 1").select("_file").distinct().collect()}
    if known is not None:
        again = counts.join(known.select(key), key, "left_semi").select("_file").distinct()
        bad |= {r[0]: f"{key} is stored already" for r in again.collect()}
    # One row for each combination of files that share a key, not for each key.
    shared = counts.groupBy(key).agg(F.array_sort(F.collect_set("_file")).alias("files")).where("size(files) > 1")
    together = [set(r.files) for r in shared.select("files").distinct().collect()]
    taken: set[str] = set()
    for file in sorted(set().union(*together)):
        if file not in bad:
            if any(file in files and files & taken for files in together):
                bad[file] = f"{key} stands in an earlier file"
            else:
                taken.add(file)
    return bad


def import_csv(spark: SparkSession, paths: str | Sequence[str], root: str, schema: str, key: str = "id",
               now_columns: Sequence[str] = ("scored_at",), run_at: dt.datetime | None = None,
               multi_line: bool = True) -> DataFrame:
    """Import headed CSV files into the typed table at ``root``, each file wholly or not at all.

    Columns are matched by name.  Columns that a file leaves out become NULL, but
    ``now_columns`` the run time and ``key`` a new unique number.  A file is refused if
    it has a column unknown to ``schema`` or one twice, a row with more or fewer fields
    than its header, a value that does not fit its type, or a key that is missing,
    recurs in it or is stored already.  Of files that share a key, the first by name
    is taken.  A file without keys is known by its rows, so importing any file again
    changes nothing.  All accepted files are committed together, as one new version.

    Returns file, n_rows and problem (NULL if imported).  Read the table with
    ``imported``.
    """
    fields = StructType.fromDDL(schema)
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    headers = file_headers(spark, paths)
    problems: dict[str, str] = {}
    for file, names in headers.items():
        odd = next((n for i, n in enumerate(names) if n not in fields.names or n in names[:i]), None)
        if odd is not None or None in names:
            problems[file] = f"unknown or repeated column {odd}"
    readable = {f: names for f, names in headers.items() if f not in problems}

    text = read_by_header(spark, readable, fields.names, multi_line)
    keyless = [f for f, names in readable.items() if key not in names]
    without_key = F.col("_file").isin(keyless)
    checked = F.coalesce(F.when(F.col("_ragged"), "number of fields"), misfit(text, fields),
                         F.when(F.col(key).isNull() & ~without_key, key))
    rows = stored(text.select("_file", checked.alias("_problem"), F.xxhash64(*fields.names).alias("_row"),
                              *(typed(F.col(f.name), f.dataType).alias(f.name) for f in fields)), "import_rows")
    files = {r["_file"]: r for r in rows.groupBy("_file").agg(
        F.count("*").alias("n"), F.min("_problem").alias("problem"),
        F.sum(F.col("_row").cast("decimal(38,0)")).cast("string").alias("total")).collect()}
    problems |= {f: f"value of {r.problem}" if r.problem in fields.names else r.problem
                 for f, r in files.items() if r.problem}

    table = read_versions(spark, root)
    sums = {f: f"{r.n}:{r.total}" for f, r in files.items()}
    seen = {r[0] for r in table.select("_source").distinct().collect()} if table is not None and keyless else set()
    for file in sorted(set(keyless) & set(sums)):
        if file not in problems:
            if sums[file] in seen:
                problems[file] = "imported already"
            seen.add(sums[file])
    problems |= _clashes(rows.where(~F.col("_file").isin(list(problems))), table, key)

    taken = [f for f in sums if f not in problems]
    if taken:
        source = F.create_map(*(F.lit(x) for f in taken for x in (f, sums[f])))[F.col("_file")]
        new = rows.where(F.col("_file").isin(taken)).withColumn("_source", source)
        for c in now_columns:
            lacking = [f for f in taken if c not in readable[f]]
            new = new.withColumn(c, F.when(F.col("_file").isin(lacking), F.lit(run_at)).otherwise(F.col(c)))
        used = [t.where(F.col(key) < HASHED_IDS_FROM).agg(F.max(key)).first()[0] for t in (new, table) if t is not None]
        next_key = F.monotonically_increasing_id() + (max((u for u in used if u is not None), default=0) + 1)
        new = new.withColumn(key, F.coalesce(key, next_key).cast(fields[key].dataType))
        write_version(spark, new.select(*fields.names, "_source"), root)
    report = [(unquote(f), files[f].n if f in files else None, problems.get(f)) for f in headers]
    return spark.createDataFrame(report, "file string, n_rows long, problem string")


def imported(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The table that ``import_csv`` keeps at ``root``; empty before the first import."""
    table = read_versions(spark, root)
    return spark.createDataFrame([], schema) if table is None else table.drop("_source")
