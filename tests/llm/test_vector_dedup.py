"""Near-equal vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from retentio.llm.vector_dedup import similar_vectors
from tests.conftest import spark

SCHEMA = "vec_id long, embedding array<float>, key string, node int, id string"


def plain_groups(rows, least=0.95):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: {j for j, w in usable.items() if j != i and len(v) == len(w)
                 and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least} for i, v in usable.items()}
    out = []
    for i, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out.append((i, len(links.get(i, ())), min(seen), min(seen) == i))
    return sorted(out)


@pytest.mark.parametrize("size, options", [(6, {}), (3, {"pivots": 5, "block_rows": 40}), (16, {"pivots": 3, "block_rows": 25})])
def test_links_equal_all_pairs(spark, size, options):
    rng = np.random.default_rng(size)
    centres = rng.standard_normal((12, size))
    spread = np.where(rng.random(300) < 0.5, 0.1, 0.5)[:, None]
    vectors = (centres[rng.integers(0, 12, 300)] + spread * rng.standard_normal((300, size))).astype(np.float32)
    vectors[250:] = vectors[249]  # a large group of copies
    vectors[200] = 3 * vectors[100]
    rows = [(1000 - i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1, None), (2, [0.0] * size), (3, [float("nan")] * size), (4, [None] * size), (5, [1.0, 2.0]),
             (6, [2.0, 4.0]), (7, []), (8, [float("inf")] + [1.0] * (size - 1))]
    df = spark.createDataFrame([(*r, "k", 0, "x") for r in rows], SCHEMA)
    assert sorted(tuple(r) for r in similar_vectors(df, **options).collect()) == plain_groups(rows)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(3, [1.0, 0.0]), (3, [1.0, 0.0]), (None, [2.0, 0.0]), (None, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((r.n_links, str(r.component_id), r.kept) for r in similar_vectors(df).collect())
    assert got == [(0, "None", True), (2, "3", False), (2, "3", True), (2, "3", True)]
    assert similar_vectors(df.limit(0)).count() == 0
