"""CSV files read by their own headers, typed and taken whole or not at all."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from retentio.session import fresh_work_path
from retentio.sources.csv import csv_append
from retentio.sources.csv_import import import_csv, imported

SCHEMA = "id bigint, user_id string, day date, score decimal(5,4), note string, scored_at timestamp"
NOW = dt.datetime(2027, 1, 1, 12)


@pytest.fixture
def load(spark, tmp_path):
    """Writes made-up files and imports them; returns their problems by name, and the table."""
    root = fresh_work_path(spark, "imported")

    def run(**files):
        folder = tmp_path / f"batch {len(list(tmp_path.iterdir()))}"
        folder.mkdir()
        for name, text in files.items():
            (folder / f"{name}.csv").write_bytes(text.encode())
        report = {r.file.rsplit("/", 1)[1][:-4]: r.problem for r in import_csv(
            spark, str(folder), root, SCHEMA, run_at=NOW).collect()}
        return report, sorted((tuple(r) for r in imported(spark, root, SCHEMA).collect()), key=lambda r: r[0])
    return run


def test_columns_are_matched_by_name_and_text_is_kept(load):
    at = dt.datetime(2026, 8, 1, 9, 30, 0, 123456)
    note = ' a, ""b"" \\ "" \\"" é한\nnext\n\n line '
    problems, table = load(
        one=f'id,user_id,day,score,note,scored_at\n\n1,U1,2026-08-01,0.5,"{note}",2026-08-01T09:30:00.123456Z\n\n  \n',
        two='note,scored_at,score,id,day,user_id\r\n"",2026-08-01 18:30:00.123456+09,1.00005,2,,"\\"\r\n')
    assert problems == {"one": None, "two": None}
    assert table == [(1, "U1", dt.date(2026, 8, 1), Decimal("0.5000"), note.replace('""', '"'), at),
                     (2, "\\", None, Decimal("1.0001"), None, at)]


def test_left_out_columns_get_a_time_and_a_new_id(load):
    _, table = load(a="id,user_id\n7,u\n", b="user_id,score\nv,0.1\nw,0.2\n")
    assert [r[1] for r in table] == ["u", "v", "w"] and {r[5] for r in table} == {NOW}
    assert len({r[0] for r in table}) == 3
    problems, again = load(a="id,user_id\n7,u\n", b="user_id,score\nv,0.1\nw,0.2\n", c="user_id\nx\n")
    assert problems == {"a": "id is stored already", "b": "imported already", "c": None}
    assert again[:3] == table and len({r[0] for r in again}) == 4


@pytest.mark.parametrize("text", [
    "id,other\n1,x\n", "id,id\n1,1\n", "id,score\n1,0.5\n2,10\n", "id,score\n1,high\n", "id,day\n1,2026-02-30\n",
    "id,day\n1,2026\n", "id,scored_at\n1,soon\n", "id\n1\n2\n1\n", "id,user_id\n1,a,b\n", "id,user_id\n1\n",
    "id,user_id\n,a\n", "id\n1.5\n", "id,\n1,2\n"])
def test_a_bad_file_leaves_no_row(load, text):
    problems, table = load(bad=text, good="id,user_id\n5,u\n")
    assert problems["bad"] and problems["good"] is None
    assert [r[:2] for r in table] == [(5, "u")]


def test_of_files_that_share_an_id_the_first_is_taken(load):
    problems, table = load(a="id,score\n1,x\n", b="id\n1\n2\n", c="id\n2\n3\n", d="id\n3\n", e="")
    assert {f for f, p in problems.items() if p is None} == {"b", "d"}
    assert [r[0] for r in table] == [1, 2, 3]


def test_append_reads_each_header_and_keeps_the_types(spark, tmp_path):
    table = str(tmp_path / "typed")
    spark.sql("select 'u0' user_id, 'p0' prod_id, cast(0.5 as decimal(5,4)) score").write.parquet(table)
    (tmp_path / "a.csv").write_text("user_id,prod_id,score\nu1,p1,0.25\n")
    (tmp_path / "b.csv").write_text("score,prod_id,user_id\n0.75,p2,u2\n")
    assert csv_append(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], table) == 2
    (tmp_path / "c.csv").write_text("user_id,prod_id,score\nu3,p3,0.1\nu4,p4,much\n")
    (tmp_path / "d.csv").write_text("user_id,prod_id,score\nu3,p3,0.1,more\n")
    for bad in "cd":
        with pytest.raises(ValueError):
            csv_append(spark, str(tmp_path / f"{bad}.csv"), table)
    assert sorted(map(tuple, spark.read.parquet(table).collect())) == [
        ("u0", "p0", Decimal("0.5")), ("u1", "p1", Decimal("0.25")), ("u2", "p2", Decimal("0.75"))]
