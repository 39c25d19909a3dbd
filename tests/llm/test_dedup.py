"""Exact and near de-duplication, repeated passages and components against plain versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from retentio.llm import exact_dedup, near_dedup, repeats
from retentio.llm.components import connected_components
from tests.conftest import spark

SCHEMA = "doc_id long, text string, row string, key string, id string"


def frame(spark, pairs):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "k", "x") for i, t in pairs], SCHEMA)


def sentence(rng, n):
    return " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "eta", "iota", "kappa", "mu"]) + str(rng.randrange(40))
                    for _ in range(n))


def test_components_take_the_smallest_node(spark):
    edges = [(5, 4), (4, 3), (3, 2), (9, 8), (7, 7), (None, 1), (2, 5)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in got.collect()} == {(2, 2), (3, 2), (4, 2), (5, 2), (8, 8), (9, 8)}


def test_exact_dedup_keeps_the_largest_id_and_remembers(spark):
    docs = frame(spark, [(1, "Same"), (4, "sAME"), (2, "ÄB"), (3, "äb"), (5, None), (6, ""), (7, "last"), (7, "last")])
    index = exact_dedup.create_index(spark, buckets=4)
    for _ in range(2):  # the same batch again changes nothing
        got = {(r.id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(docs, index).collect()}
        assert got == {(1, 4, 2, False), (4, 4, 2, True), (2, 2, 1, True), (3, 3, 1, True), (5, 6, 2, False),
                       (6, 6, 2, True), (7, 7, 2, True)}
    assert spark.table(index).count() == 5
    later = frame(spark, [(9, "same"), (10, "new")])
    assert {(r.id, r.kept) for r in exact_dedup.deduplicate(later, index).collect()} == {(9, False), (10, True)}


def test_exact_dedup_leaves_one_row_with_all_columns(spark):
    docs = frame(spark, [(7, "last"), (7, "last"), (1, "x"), (2, "X"), (None, "x")])
    left = exact_dedup.drop_duplicates(docs, exact_dedup.create_index(spark, buckets=4))
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(2, "X"), (7, "last")]
    assert exact_dedup.drop_duplicates(docs.limit(0), exact_dedup.create_index(spark, buckets=4)).count() == 0


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


@pytest.mark.parametrize("block", [4_000_000, 3000])
def test_near_duplicates_match_all_pairs(spark, block):
    rng = random.Random(3)
    texts = [None, "", "one word", "ONE word", "  "]
    for _ in range(12):
        words = sentence(rng, 120).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 4, 6, 9])):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    sets = [shingle_set(t, 4) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
        if all(smallest[s] == s for s in smallest):
            break
    found = near_dedup.near_duplicates(frame(spark, enumerate(texts)), shingle_words=4, block_shingles=block).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), smallest[i], smallest[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("most_texts", [20_000, 2])
def test_repeated_passages_match_a_plain_count(spark, most_texts):
    rng = random.Random(8)
    shared = [sentence(rng, n) for n in (30, 45, 80)]
    texts = [None, "", "short", "a" * 450, "é" * 120]
    texts += [sentence(rng, 20) + rng.choice(shared)[rng.randrange(9):] + sentence(rng, 15) for _ in range(25)]
    texts += [texts[-1], texts[-2] + texts[-2]]
    data, seen = [(t or "").encode() for t in texts], {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i:i + 200]] = seen.get(d[i:i + 200], 0) + 1
    want = {}
    for i, d in enumerate(data):
        gone = {b for a in range(len(d) - 199) if seen[d[a:a + 200]] > 1 for b in range(a, a + 200)}
        kept = bytes(c for b, c in enumerate(d) if b not in gone)
        want[i] = (len(d), len(gone), sum(b - 1 not in gone for b in gone), hashlib.sha256(kept).hexdigest())
    found = repeats.remove_repeats(frame(spark, enumerate(texts)), most_texts=most_texts).collect()
    assert {r.id: (r.n_bytes, r.n_removed, len(r.removed), r.kept_sha256) for r in found} == want
