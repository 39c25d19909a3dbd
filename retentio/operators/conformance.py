"""Checks of tables against their declarations: column types, keys and links to other tables.

A declaration is compiled into one pass that types every column and names the rules a row
breaks.  Keys and links are settled by short lists, of the repeated keys and of the ids
that lead nowhere, which are worked out first and then looked up by every row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.json import is_json
from retentio.sources.csv import DECIMAL_TEXT, parsed_time
from retentio.sources.snapshots import stored

UUID_TEXT = r"^[0-9A-Fa-f]{8}-([0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}$"


@dataclass(frozen=True)
class Declaration:
    """What the rows of a table must be.

    ``types`` gives each column 'uuid', 'json' or a Spark type.  ``key`` names a row;
    its columns in ``any_case`` are compared ignoring case.  ``links`` leads from a column
    to (table, column).  Where ``filled`` columns are missing, the run time is put in.
    """

    types: Mapping[str, str]
    key: tuple[str, ...]
    any_case: tuple[str, ...] = ()
    links: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    filled: tuple[str, ...] = ()


#: The tables that the service reads: current scores, score history and actions.
OUTPUT_TABLES = {
    "metric_uploads": Declaration(
        {"user_id": "uuid", "prod_id": "string", "score": "decimal(5,4)", "risk_level": "string", "model_version": "string",
         "scored_at": "timestamp"}, ("user_id", "prod_id"), any_case=("user_id",), filled=("scored_at",)),
    "scored_events": Declaration(
        {"id": "bigint", "user_id": "uuid", "prod_id": "string", "event_type": "string", "feature_date": "date",
         "score": "decimal(5,4)", "threshold": "decimal(5,4)", "model_version": "string", "explanation": "json",
         "scored_at": "timestamp"}, ("id",), filled=("scored_at",)),
    "action_log": Declaration(
        {"id": "bigint", "user_id": "uuid", "prod_id": "string", "action_type": "string", "payload": "json",
         "result": "string", "related_event_id": "bigint", "created_at": "timestamp"}, ("id",),
        links={"related_event_id": ("scored_events", "id")}, filled=("created_at",)),
}


def rounded_decimal(text: Column, kind: str) -> Column:
    """The decimal that a text of any length states, rounded half up; NULL if it does not fit ``kind``."""
    scale = int(kind.rstrip(")").split(",")[1])
    plain = F.regexp_replace(text, r"^([+-]?)0+(?=\d)", "$1")
    # Digits after the first that decides the rounding change nothing.
    plain = F.regexp_replace(plain, rf"(\.\d{{{scale + 1}}})\d+$", "$1")
    return F.when(text.rlike(DECIMAL_TEXT), F.round(plain.try_cast(f"decimal(38,{scale + 1})"), scale).try_cast(kind))


def as_declared(value: Column, held: str, kind: str) -> Column:
    """``value``, of type ``held``, in the declared type; NULL if it does not fit."""
    if held != "string":
        return value.try_cast("string" if kind in ("uuid", "json") else kind)
    if kind == "uuid":
        return F.when(value.rlike(UUID_TEXT), value)
    if kind == "json":
        return F.when(is_json(value), value)
    if kind.startswith("decimal"):
        return rounded_decimal(value, kind)
    return parsed_time(value) if kind == "timestamp" else value.try_cast(kind)


def check_table(tables: Mapping[str, DataFrame], name: str, declared: Declaration, run_at: dt.datetime
                ) -> tuple[DataFrame, DataFrame]:
    """(typed rows that break no rule, offending rows).

    Text is trimmed, and empty text is NULL, which every type allows.  A row breaks the
    rule 'key' if a key column is NULL or another row has its key, exact copies included.
    Any other rule has the name of the column that does not fit or leads nowhere.
    Offending rows are returned once for each rule: rule and row (as it came).
    """
    raw, types = tables[name], dict(tables[name].dtypes)
    clean = {c: F.nullif(F.trim(F.col(c)), F.lit("")) if types[c] == "string" else F.col(c) for c in declared.types}
    typed = {c: as_declared(clean[c], types[c], kind) for c, kind in declared.types.items()}
    keys = [F.lower(clean[c].cast("string")) if c in declared.any_case else clean[c] for c in declared.key]
    broken = [F.when(clean[c].isNotNull() & typed[c].isNull(), c) for c in declared.types]
    rows = raw.select(F.struct("*").alias("row"), F.array_compact(F.array(*broken)).alias("broken"),
                      F.struct(*(typed[c].alias(c) for c in declared.types)).alias("typed"),
                      *(k.alias(f"key{i}") for i, k in enumerate(keys)))
    rows = stored(rows, f"{name}_checked")

    names = [f"key{i}" for i in range(len(keys))]
    repeated = stored(rows.dropna(subset=names).groupBy(*names).count().where("count > 1").select(
        *names, F.lit(True).alias("repeated")), f"{name}_repeated_keys")
    no_key = F.lit(False)
    for c in names:
        no_key = no_key | F.col(c).isNull()
    rows = rows.join(repeated, names, "left").withColumn("bad0", F.when(no_key | F.col("repeated"), "key"))
    for i, (column, (table, target)) in enumerate(declared.links.items(), 1):
        link = F.col(f"typed.{column}")
        known = tables[table].select(F.col(target).alias("to"))
        nowhere = stored(rows.select(link.alias("to")).where("to is not null").distinct().join(known, "to", "left_anti").select(
            F.col("to").alias(f"to{i}")), f"{name}_open_links")
        rows = rows.join(nowhere, link == F.col(f"to{i}"), "left").withColumn(f"bad{i}", F.when(F.col(f"to{i}").isNotNull(), column))
    found = F.array_compact(F.array(*(F.col(f"bad{i}") for i in range(len(declared.links) + 1))))
    rows = rows.withColumn("broken", F.concat("broken", found))
    fits = rows.where(F.size("broken") == 0).select("typed.*")
    for c in declared.filled:
        fits = fits.withColumn(c, F.coalesce(c, F.lit(run_at).cast("timestamp")))
    return fits, rows.select(F.explode(F.array_distinct("broken")).alias("rule"), "row")


CONFORMANCE_SQL = """WITH mu AS (
  SELECT nullif(trim(user_id), '') AS user_id, nullif(trim(prod_id), '') AS prod_id, nullif(trim(score), '') AS score,
    nullif(trim(scored_at), '') AS scored_at FROM metric_uploads),
se AS (SELECT id, nullif(trim(user_id), '') AS user_id, nullif(trim(explanation), '') AS j FROM scored_events),
al AS (SELECT id, nullif(trim(user_id), '') AS user_id, nullif(trim(payload), '') AS j, related_event_id AS e FROM action_log),
r AS (
  SELECT 'metric_uploads' AS table_name, unnest([
    CASE WHEN NOT regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') THEN 'user_id' END,
    CASE WHEN score IS NOT NULL AND NOT coalesce(regexp_full_match(score, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
      AND abs(round(TRY_CAST(score AS DECIMAL(38, 12)), 4)) < 10, false) THEN 'score' END,
    CASE WHEN scored_at IS NOT NULL AND NOT (regexp_matches(scored_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}')
      AND TRY_CAST(scored_at AS TIMESTAMPTZ) IS NOT NULL) THEN 'scored_at' END,
    CASE WHEN user_id IS NULL OR prod_id IS NULL OR count(*) OVER (PARTITION BY lower(user_id), prod_id) > 1 THEN 'key' END
    ]) AS rule FROM mu
  UNION ALL
  SELECT 'scored_events', unnest([
    CASE WHEN NOT regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') THEN 'user_id' END,
    CASE WHEN NOT json_valid(j) THEN 'explanation' END,
    CASE WHEN id IS NULL OR count(*) OVER (PARTITION BY id) > 1 THEN 'key' END]) FROM se
  UNION ALL
  SELECT 'action_log', unnest([
    CASE WHEN NOT regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') THEN 'user_id' END,
    CASE WHEN NOT json_valid(j) THEN 'payload' END,
    CASE WHEN e IS NOT NULL AND e NOT IN (SELECT id FROM scored_events WHERE id IS NOT NULL) THEN 'related_event_id' END,
    CASE WHEN id IS NULL OR count(*) OVER (PARTITION BY id) > 1 THEN 'key' END]) FROM al)
SELECT table_name, rule, count(*) AS n_rows FROM r WHERE rule IS NOT NULL GROUP BY ALL"""
