"""Nearest vectors through learned, balanced partitions.

On a bounded sample, the graph of nearest neighbours is halved again and again into
equal parts with few cut edges.  A small classifier learns which part a vector
belongs to.  It files every vector under its most probable part and sends a query
to the several most probable ones, where exact distances rank the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentio.llm.common import stored


def usable(vector: Column) -> Column:
    """Not null, not all zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def neighbour_graph(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of each link from a vector to its ``count`` nearest others."""
    links = []
    squares = (vectors**2).sum(1)
    for at in range(0, len(vectors), 512):
        far = squares - 2 * vectors[at:at + 512] @ vectors.T
        far[np.arange(len(far)), np.arange(at, at + len(far))] = np.inf
        links.append(np.argpartition(far, count, axis=1)[:, :count])
    return np.repeat(np.arange(len(vectors)), count), np.concatenate(links).ravel()


def balanced_parts(a: np.ndarray, b: np.ndarray, size: int, levels: int, rounds: int = 150) -> np.ndarray:
    """2**levels equal parts: each level splits a part at the median of its slowest graph mode."""
    part, rng = np.zeros(size, np.int64), np.random.default_rng(5)
    for _ in range(levels):
        inside = part[a] == part[b]
        ends, others = np.append(a[inside], b[inside]), np.append(b[inside], a[inside])
        degree = np.bincount(ends, minlength=size) + 1.0
        totals = np.bincount(part, degree)
        mode = rng.standard_normal(size)
        for _ in range(rounds):
            mode -= (np.bincount(part, mode * degree) / totals)[part]
            mode = (mode + (np.bincount(ends, mode[others], size) + mode) / degree) / 2
            mode /= np.sqrt(np.bincount(part, mode**2) + 1e-30)[part]
        order = np.lexsort((mode, part))
        first = np.searchsorted(part[order], np.arange(part.max() + 1))
        rank = np.empty(size, np.int64)
        rank[order] = np.arange(size) - first[part[order]]
        part = 2 * part + (2 * rank >= np.bincount(part)[part])
    return part


@dataclass
class Router:
    """A classifier with one hidden layer that gives each part a score."""

    hidden: np.ndarray
    output: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        x = np.maximum(vectors @ self.hidden[:-1] + self.hidden[-1], 0)
        return x @ self.output[:-1] + self.output[-1]


def fit_router(vectors: np.ndarray, parts: np.ndarray, width: int = 128, rounds: int = 300) -> Router:
    rng, kinds = np.random.default_rng(3), int(parts.max()) + 1
    x = np.hstack([vectors, np.ones((len(vectors), 1))])
    theta = [rng.standard_normal((x.shape[1], width)) * (2 / x.shape[1])**0.5, np.zeros((width + 1, kinds))]
    moments = [[np.zeros_like(t), np.zeros_like(t)] for t in theta]
    wanted = np.eye(kinds)[parts]
    for step in range(1, rounds + 1):
        h = np.hstack([np.maximum(x @ theta[0], 0), np.ones((len(x), 1))])
        z = h @ theta[1]
        p = np.exp(z - z.max(1, keepdims=True))
        slope = (p / p.sum(1, keepdims=True) - wanted) / len(x)
        slopes = [x.T @ (slope @ theta[1][:-1].T * (h[:, :-1] > 0)), h.T @ slope]
        for i, g in enumerate(slopes):
            m = moments[i]
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g**2
            theta[i] = theta[i] - 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    return Router(*theta)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def train_router(vectors: DataFrame, levels: int, most_rows: int, n_ids: int) -> Router | None:
    """Learn 2**levels parts from at most ``most_rows`` different vectors, chosen by a hash of their ids.

    ``n_ids`` is about the number of ids.  It bounds the hashes of rows that can be
    chosen, so that only these are compared to find repeated rows.
    """
    share = 1.5 * most_rows / max(n_ids, 1)
    if share < 1:
        vectors = vectors.where(F.xxhash64("id") <= int(share * 2**64) - 2**63)
    sample = vectors.select("id", "vector").distinct().orderBy(F.xxhash64("id"), "id").limit(most_rows).toArrow()
    if len(sample) < 20 << levels:
        return None
    x = matrix(sample.column("vector").combine_chunks())
    return fit_router(x, balanced_parts(*neighbour_graph(x, 10), len(x), levels))


def nearest(query: np.ndarray, query_id, base: np.ndarray, squares: np.ndarray, ids: np.ndarray, count: int) -> tuple:
    """Positions and exact distances of the ``count`` nearest rows with another id, ties to smaller ids."""
    rough = squares - 2 * base @ query
    rough[ids == query_id] = np.inf
    near = np.arange(len(base))
    if len(base) > count:
        edge = np.partition(rough, count - 1)[count - 1]
        near = np.flatnonzero(rough <= edge + 1e-9 * (squares.max() + query @ query))
    near = near[ids[near] != query_id]
    exact = np.sqrt(((base[near] - query)**2).sum(1))
    best = np.lexsort((ids[near], exact))[:count]
    return near[best], exact[best]


def search(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 10,
           levels: int = 4, probes: int = 15, most_rows: int = 6000, block_rows: int = 50_000) -> DataFrame:
    """The ``count`` nearest other vectors of every row for which ``queries`` (a condition) holds.

    Returns query_id, rank from 1, id and score (the Euclidean distance in double
    precision).  Ties go to smaller ids.  Rows without an id, without a usable
    vector or with one of unusual length take no part; rows with the query's own id are no candidates; repeated rows
    count once.  A small table is searched whole.  Parts and their queries are cut
    into blocks of about ``block_rows`` rows, and every query meets every block.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = (vectors.select(vectors[id_col].alias("id"), vectors[vector_col].alias("vector"), queries.alias("asks"))
            .where(F.col("id").isNotNull() & usable(F.col("vector"))))
    length = (rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("count"), F.approx_count_distinct("id").alias("ids"))
              .orderBy(F.desc("count"), "n").first())
    rows = rows.where(F.size("vector") == (length["n"] if length else 0))
    router = train_router(rows, levels, most_rows, length["ids"] if length else 0)
    rows = rows.groupBy("id", "vector").agg(F.max("asks").alias("asks"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                parts = np.zeros((len(batch), 1), np.int64)
                if router:
                    parts = np.argsort(-router.scores(matrix(batch.column("vector"))), axis=1)[:, :probes]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(parts))],
                                                 [*batch.schema.names, "parts"])

    numbers = vectors.schema[vector_col].dataType.simpleString()
    filed = stored(rows.mapInArrow(
        route, f"id {kind}, vector {numbers}, asks boolean, parts array<long>"), "filed")
    base = filed.select(F.col("parts")[0].alias("part"), "id", "vector")
    asked = filed.where("asks").select(F.explode("parts").alias("part"), F.col("id").alias("query_id"),
                                       F.col("vector").alias("wanted")).distinct()

    def counted(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("part").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

    sizes = counted(base, "blocks").join(counted(asked, "asked_blocks"), "part")
    base = base.join(F.broadcast(sizes), "part").select(
        "part", F.pmod(F.xxhash64("id", "vector"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("asked_blocks") - 1)).alias("asked_block"), "id", "vector")
    asked = asked.join(F.broadcast(sizes), "part").select(
        "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("query_id"), "asked_blocks").cast("int").alias("asked_block"), "query_id", "wanted")

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(left) and len(right):
            x, ids = matrix(left.column("vector").combine_chunks()), left.column("id").to_numpy()
            squares = (x**2).sum(1)
            for query_id, vector in zip(right.column("query_id").to_pylist(), matrix(right.column("wanted").combine_chunks())):
                at, far = nearest(vector, query_id, x, squares, ids, count)
                found += zip([query_id] * len(at), ids[at].tolist(), far.tolist())
        columns = list(zip(*found)) or [()] * 3
        return pa.table({n: pa.array(c, t) for n, c, t in zip(
            ("query_id", "id", "score"), columns,
            (right.schema.field("query_id").type, left.schema.field("id").type, pa.float64()))})

    keys = ["part", "block", "asked_block"]
    found = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        rank, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "id", "score")
