"""Each rule of a declared table on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from retentio.operators.conformance import Declaration, check_table

NOW = dt.datetime(2027, 1, 1)
U = "0a1B2c3d-0000-4000-8000-00000000000{}"
TABLE = Declaration({"user_id": "uuid", "score": "decimal(5,4)", "info": "json", "event": "bigint", "at": "timestamp"},
                    ("user_id",), any_case=("user_id",), links={"event": ("events", "id")}, filled=("at",))
GOOD = {"user_id": U.format(1), "score": "0.5", "info": '{"a": 1}', "event": "7", "at": "2026-08-01T10:00:00Z"}


def broken(spark, *changes):
    """The rules broken by rows that differ from a good row, in order of the rows."""
    rows = [(i, *({**GOOD, "user_id": U.format(i)} | c).values()) for i, c in enumerate(changes)]
    table = spark.createDataFrame(rows, "key0 int, user_id string, score string, info string, event string, at string")
    events = spark.createDataFrame([(7,)], "id long")
    fits, offending = check_table({"t": table, "events": events}, "t", TABLE, NOW)
    found = [set() for _ in rows]
    for r in offending.collect():
        found[r.row.key0].add(r.rule)
    assert fits.count() == sum(not f for f in found)
    return found, fits


def test_types_keys_and_links(spark):
    scores = {"9.99994": 0, "9.99995": 1, "-9.99995": 1, "10": 1, "1e3": 1, "": 0, " .5 ": 0, "000000000001.": 0,
              "n/a": 1, "+0." + "3" * 90: 0, "1" * 60: 1, "-": 1, ".": 1}
    found, _ = broken(spark, *({"score": s} for s in list(scores)[:9]))
    assert found == [{"score"} if bad else set() for bad in list(scores.values())[:9]]
    found, _ = broken(spark, *({"score": s} for s in list(scores)[9:]))
    assert found == [{"score"} if bad else set() for bad in list(scores.values())[9:]]
    found, fits = broken(
        spark, {}, {"user_id": U.format(0).upper()}, {"user_id": " "}, {"user_id": "x"}, {"event": "8"}, {"event": None},
        {"info": "{"}, {"at": "2026-02-30 10:00", "score": "x"}, {"at": None, "info": "[1, null]"})
    assert found == [{"key"}, {"key"}, {"key"}, {"user_id"}, {"event"}, set(), {"info"}, {"at", "score"}, set()]
    assert dict(fits.dtypes)["score"] == "decimal(5,4)"
    assert {(r.user_id, r.score, r.event, r["at"]) for r in fits.collect()} == {
        (U.format(5), Decimal("0.5"), None, dt.datetime(2026, 8, 1, 10)), (U.format(8), Decimal("0.5"), 7, NOW)}
