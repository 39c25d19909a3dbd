"""The filter audit against plain counting over all orders."""

from __future__ import annotations

import itertools
import random
import re

from retentio.llm import filter_audit as A
from tests.conftest import spark

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_failures(rows):
    """The letters of the filters that each (id, text) fails."""
    out = []
    for i, text in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((t or "") == text and j < i for j, t in rows)}
        out.append({f for f, bad in fails.items() if bad})
    return out


def test_transducer_counts_like_regular_expressions(monkeypatch):
    monkeypatch.setattr(A, "_PIECE", 7)  # words and code points lie across pieces
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice("abAB \t\n é한😀#|") for _ in range(rng.randrange(60)))
        words = WORD.findall(text)
        assert A.transduce(text.encode()) == (len(words), len(re.findall("[A-Z]", text)), len(text),
                                              len(re.findall(r"[#$%&*|]", text)), len(set(words)))


def test_every_order_is_counted(spark):
    rng = random.Random(5)
    texts = [None, "", "one # two", "one # two", " ".join(f"w{i}" for i in range(60)),
             " ".join(f"w{i}" for i in range(60)), "SHOUT " * 55, "same " * 70]
    texts += [" ".join(rng.choice(["Ab", "cd", "ef", f"x{rng.randrange(99)}", "$"]) for _ in range(rng.randrange(90)))
              for _ in range(60)]
    rows = [(i, t, rng.choice(["s1", "s2", None]), rng.random() < .5, rng.random() < .2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r[:3], "x", 1) for r in rows],
                                 "doc_id long, text string, source string, id string, digest int")
    marks = spark.createDataFrame([(r[0], r[3], r[4]) for r in rows], "id long, good boolean, toxic boolean")
    judged = A.failed_filters(A.measure(docs)).join(marks, "id", "left")
    got = {tuple(r) for r in A.order_effects(judged).collect()}

    failures, want = plain_failures([r[:2] for r in rows]), set()
    for part in ("s1", "s2", ""):
        mine = [(f, r[3], r[4]) for f, r in zip(failures, rows) if (r[2] or "") == part]
        removed, cells = {}, []
        for order in itertools.permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                here = [m for m in left if letter in m[0]]
                left = [m for m in left if letter not in m[0]]
                removed[letter] = removed.get(letter, 0) + len(here)
                failing = sum(letter in m[0] for m in mine)
                cells.append((part, "".join(order), step, len(left), len(here), failing - len(here),
                              sum(m[0] == {letter} for m in mine), sum(m[1] for m in here), sum(m[2] for m in here)))
        want |= {(*c, removed[c[1][c[2] - 1]]) for c in cells}
    assert got == want and len(got) == 3 * 600


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(2, "a", "s"), (2, "a", "s"), (None, "a", "s"), (1, "b", None), (None, "c", "s")],
                                 "doc_id long, text string, source string")
    assert sorted((r.n_code_points, r.id or 0, r.copied) for r in A.measure(docs).collect()) == [
        (1, 0, False), (1, 0, True), (1, 1, False), (1, 2, False), (1, 2, False)]
    judged = A.failed_filters(A.measure(docs.limit(0))).selectExpr("*", "true good", "true toxic")
    assert A.order_effects(judged).count() == 0
