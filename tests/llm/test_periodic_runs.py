"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random

import numpy as np

from retentio.llm import periodic_runs as R
from tests.conftest import spark


def plain_runs(words, least):
    """Every maximal stretch with a smallest period, found by comparing words one period apart."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        end = q
        while end < len(words):
            start = end - q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            stretch = words[start:end]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, q))
            if len(stretch) >= max(least, 2 * q) and not smaller:
                found.append((start, len(stretch), q))
            end += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(1)
    for _ in range(800):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randrange(1, 9)
            words = [words[i if i < start else min(start + (i - start) % period, len(words) - 1)]
                     for i in range(len(words))]
        hashes = np.array([7919 * w + 13 for w in words], np.uint64)
        for least in (2, 5, 12):
            assert R.periodic_runs(hashes, least) == plain_runs(words, least)


def test_texts_keep_one_period(spark):
    chant = "la Di da " * 5
    rows = [(1, f"He sang\t{chant}and left"), (2, None), (3, " \n"), (4, "x " * 12), (4, "x " * 12), (None, "X x " * 5)]
    docs = spark.createDataFrame([(*r, "r", 0) for r in rows], "doc_id long, text string, runs string, id int")
    got = [(r.id, [tuple(x) for x in r.runs], r.collapsed) for r in R.collapse_runs(docs).collect()]
    assert got == [(1, [(2, 15, 3)], "He sang la Di da and left"), (2, [], ""), (3, [], ""), (4, [(0, 12, 1)], "x"),
                   (4, [(0, 12, 1)], "x"), (None, [], "X x X x X x X x X x")]
    assert R.collapse_runs(docs.limit(0)).count() == 0


def test_a_very_long_text(spark):
    verse = [f"w{i * i % 977}" for i in range(5000)]
    docs = spark.createDataFrame([(1, " ".join(verse * 40))], "doc_id long, text string")
    row = R.collapse_runs(docs).first()
    whole = [r for r in row.runs if r.length == 200_000]
    assert len(whole) == 1 and len(row.collapsed.split()) <= whole[0].period
