"""Headed CSV files read as text, and validation of daily metric lines.

Files are read with Spark's CSV reader with every column as a string (no
inference pass); empty fields become NULL, quoted fields may hold commas,
doubled quotes and, with ``multi_line``, line breaks.  Lines with too few or
too many fields are kept and flagged in ``_corrupt_record``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from retentio.sources.csv_import import file_headers, misfit, read_by_header, typed
from retentio.sources.snapshots import path_exists, stored

RISK_LEVELS = ("high", "medium", "low")
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
#: Decimals from 0 to 1: no whole part, or 1 without a fraction, or minus zero.
UNIT_TEXT = r"^([+]?0*(\.[0-9]*)?|[+]?0*1(\.0*)?|-0*(\.0*)?)$"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?Z?$"


def read_headed_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                    multi_line: bool = False) -> DataFrame:
    """Read headed CSV files with the given column names, all as text.

    Adds ``src_file``, unless the files have that column, and ``_corrupt_record``
    (the raw line when its field count does not match the header).  ``multi_line`` allows quoted line
    breaks but makes each file one split.
    """
    schema = StructType([StructField(c, StringType()) for c in columns]
                        + [StructField("_corrupt_record", StringType())])
    df = (spark.read.schema(schema)
          .option("header", True).option("escape", '"').option("multiLine", multi_line)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
          .option("enforceSchema", False)
          .csv(list(paths) if not isinstance(paths, str) else paths))
    return df if "src_file" in columns else df.withColumn("src_file", F.input_file_name())


def _t(c: str) -> Column:
    return F.trim(F.col(c))


def parsed_score(c: Column) -> Column:
    """The decimal in [0, 1] that a text of any length states, else NULL.

    The bounds are checked on the text.  Digits after the fifth decide nothing
    when rounding half up to four decimals and are cut before the cast.
    """
    kept = F.regexp_replace(c, r"(\.[0-9]{5})[0-9]+$", "$1")
    return F.when(c.rlike(DECIMAL_TEXT) & c.rlike(UNIT_TEXT), kept.try_cast("decimal(38,10)"))


def parsed_time(c: Column) -> Column:
    """ISO-8601 date-time text (T or space, optional Z) read as UTC; NULL when invalid."""
    body = F.regexp_replace(F.regexp_replace(c, "Z$", ""), "T", " ")
    return F.when(c.rlike(ISO_DATETIME), F.try_to_timestamp(F.concat(body, F.lit("Z"))))


def reject_reason(df: DataFrame) -> Column:
    """First failed check of a metric line, or NULL when it is valid."""
    user, prod = _t("user_id"), _t("prod_id")
    score = parsed_score(_t("score"))
    level = F.lower(_t("risk_level"))
    ts = parsed_time(_t("scored_at"))
    return (F.when(user.isNull() | (user == ""), "user_id")
            .when(prod.isNull() | (prod == ""), "prod_id")
            .when(score.isNull(), "score")
            .when(level.isNull() | ~level.isin(*RISK_LEVELS), "risk_level")
            .when(ts.isNull(), "scored_at"))


def metric_rejects(lines: DataFrame) -> DataFrame:
    return (lines.withColumn("reason", reject_reason(lines)).where(F.col("reason").isNotNull())
            .select("src_file", "line_no", "reason"))


def valid_metrics(lines: DataFrame) -> DataFrame:
    """Typed current-score rows: one per (user, product), the latest valid line."""
    ok = lines.withColumn("reason", reject_reason(lines)).where(F.col("reason").isNull())
    typed = ok.select(
        F.lower(_t("user_id")).alias("user_id"), _t("prod_id").alias("prod_id"),
        F.round(parsed_score(_t("score")), 4).cast("decimal(5,4)").alias("score"),
        F.lower(_t("risk_level")).alias("risk_level"), _t("model_version").alias("model_version"),
        parsed_time(_t("scored_at")).alias("scored_at"), "src_file", "line_no")
    order = F.struct("scored_at", "src_file", "line_no",
                     F.struct("score", "risk_level", "model_version").alias("v"))
    best = typed.groupBy("user_id", "prod_id").agg(F.max(order).alias("m"))
    return best.select("user_id", "prod_id", F.col("m.v.score").alias("score"),
                       F.col("m.v.risk_level").alias("risk_level"),
                       F.col("m.v.model_version").alias("model_version"),
                       F.col("m.scored_at").alias("scored_at"))


def csv_append(spark: SparkSession, paths: str | Sequence[str], table_path: str,
               transform: Callable[[DataFrame], DataFrame] | None = None,
               multi_line: bool = False) -> int:
    """Append headed CSV files to a Parquet table: extract, transform, align, load.

    Every file is read by its own header, as text (no inference pass).  ``transform``
    is an optional whole-batch hook (identity by default).  The table fixes the layout:
    a batch column it lacks is dropped, and one that the batch lacks raises, as does a
    value that does not fit the column's type or a row with more or fewer fields than
    its header, all before anything is written.  A first load takes the batch's own
    columns.  An empty batch writes nothing.  The append is one Spark write, so its
    files are committed together or not at all.  Returns the number of rows appended.
    """
    headers = file_headers(spark, paths)
    for file, names in headers.items():
        if None in names or len(set(names)) < len(names):
            raise ValueError(f"{file} has a nameless or repeated column")
    columns = list(dict.fromkeys(c for names in headers.values() for c in names))
    table = spark.read.parquet(table_path).schema if path_exists(spark, table_path) else None
    if not columns:
        return 0
    common = [c for c in columns if all(c in names for names in headers.values())]
    rows = stored(read_by_header(spark, headers, columns, multi_line), "csv_rows")
    ragged = rows.where("_ragged").select("_file").first()
    if ragged:
        raise ValueError(f"{ragged[0]} has a row with more or fewer fields than its header")
    batch = rows.drop("_file", "_ragged")
    if transform is not None:
        batch = batch.transform(transform)
    if table is not None:
        missing = [c for c in table.names if c not in batch.columns or (c in columns and c not in common)]
        if missing:
            raise ValueError(f"batch lacks table columns {missing}")
        text = batch.select(*(F.col(c).cast("string") for c in table.names))
        batch = text.select(misfit(text, table).alias("_misfit"), *(typed(text[f.name], f.dataType).alias(f.name)
                                                                     for f in table))
    batch = stored(batch, "csv_batch")
    if table is not None:
        wrong = batch.where("_misfit is not null").select("_misfit").first()
        if wrong:
            raise ValueError(f"a value does not fit the table's column {wrong[0]}")
        batch = batch.drop("_misfit")
    n = batch.count()
    if n:
        batch.write.mode("append").parquet(table_path)
    return n
