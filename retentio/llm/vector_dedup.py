"""Groups of near-equal vectors by an exact range join in a metric space.

Vectors of length one at cosine c lie sqrt(2 - 2 c) apart, so alike vectors are those
within a fixed range.  A few pivots, far from each other, cut the space into cells: each
vector resides in the cell of its nearest pivot.  By the triangle inequality, a vector
can be in range of a resident of another cell only if that cell's pivot is at most twice
the range farther away than its own, and at most the range outside the cell's radius.
To such cells it is sent as a visitor.  Each cell then joins independently, in blocks
of bounded size, and every pair of cells meets in one of the two.

The join reports counts of links and only those links that join two groups, so its
output grows with the vectors, however many pairs are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.common import stored
from retentio.llm.components import connected_components
from retentio.llm.neighbours import matrix, usable

#: Added to all bounds, so that rounding loses no pair.
SLACK = 1e-6
_TILE = 128


def directions(column: pa.Array) -> np.ndarray:
    """The vectors in double precision, scaled to length one."""
    x = matrix(column)
    x /= np.abs(x).max(1, keepdims=True)  # squares of very large or small components stay finite
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def far_apart(x: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows, each the farthest from those before it."""
    chosen, gap = [0], np.full(len(x), np.inf)
    while len(chosen) < count:
        gap = np.minimum(gap, ((x - x[chosen[-1]])**2).sum(1))
        if gap.max() < SLACK:
            break
        chosen.append(int(gap.argmax()))
    return x[chosen]


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * x @ pivots.T, 0))


def cells_to_visit(away: np.ndarray, home: np.ndarray, radii: np.ndarray, reach: float) -> np.ndarray:
    """For each vector (row) and cell, whether a resident of the cell may be in range.

    Of two cells only one is visited by the other, in turns, so all have as many visitors.
    """
    cells = np.arange(len(radii))
    near = (away <= away[np.arange(len(home)), home][:, None] + 2 * reach + SLACK) & (away <= radii + reach + SLACK)
    turn = (cells < home[:, None]) == ((cells + home[:, None]) % 2 == 0)
    return near & turn & (cells != home[:, None])


def links_within(x: np.ndarray, y: np.ndarray | None, copies: np.ndarray, least: float
                 ) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """How many rows each row links with, and links that join all that links connect.

    Pairs are taken from ``x`` and ``y`` or, without ``y``, from ``x`` alone; the rows
    of ``y`` are numbered after those of ``x``.  ``copies`` says how often each row counts.
    """
    shift = 0 if y is None else len(x)
    others = x if y is None else y
    counts, group, joined = np.zeros(len(copies), np.int64), np.arange(len(copies)), []
    for at in range(0, len(x), _TILE):
        alike = x[at:at + _TILE] @ others.T >= least
        if y is None:
            alike &= np.arange(len(x)) > np.arange(at, at + len(alike))[:, None]
        for i in np.flatnonzero(alike.any(1)):
            near, row = np.flatnonzero(alike[i]) + shift, at + int(i)
            counts[row] += copies[near].sum()
            counts[near] += copies[row]
            apart = near[group[near] != group[row]]
            if len(apart):
                names, first = np.unique(group[apart], return_index=True)
                joined += [(row, int(apart[f])) for f in first]
                group[np.isin(group, names)] = group[row]
    return counts, joined


def _join(least: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("block")
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        x, low, high = directions(table.column("vector").combine_chunks()), key[1].as_py(), key[2].as_py()
        cut = int((table.column("block").to_numpy() == low).sum())
        counts, joined = links_within(x[:cut], None if low == high else x[cut:], copies, least)
        some = np.flatnonzero(counts)
        a, b = np.array(joined, np.int64).reshape(-1, 2).T
        return pa.table({"a": np.concatenate([nodes[some], nodes[a]]),
                         "b": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(nodes[b], pa.int64())]),
                         "links": np.concatenate([counts[some], np.zeros(len(a), np.int64)])})
    return run


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
                    pivots: int = 16, sample_rows: int = 4096, block_rows: int = 20_000) -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine`` (above 0), and group what links connect.

    Returns per input row: id, n_links (other rows linked with it), component_id (the
    smallest id of its group) and kept (its id is that smallest).  Vectors that are
    null, zero or hold null or non-finite components link with nothing, and vectors of
    different lengths do not link.  Repeated rows link with each other.  A null id
    counts only if its group has no other.  The pivots are chosen among at most
    ``sample_rows`` vectors, which bounds what the driver holds and changes no link.
    """
    reach = (2 - 2 * cosine)**0.5
    key = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), F.reverse("vector"))).alias("key")
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].alias("vector")).withColumn(
        "key", F.when(usable(F.col("vector")), key))
    # Equal vectors are one node, combined in every task before they are shuffled.
    nodes = stored(rows.where("key is not null").groupBy("key").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("low"))
        .withColumn("node", F.monotonically_increasing_id()), "vector-nodes")

    lengths = nodes.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usual = lengths["n"] if lengths else 0
    sample = nodes.where(F.size("vector") == usual).orderBy(F.xxhash64("key"), "key").limit(sample_rows)
    sampled = sample.select("vector").toArrow().column("vector").combine_chunks()
    centres = far_apart(directions(sampled), pivots) if len(sampled) else np.zeros((0, 0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = distances(directions(batch.column("vector")), centres)
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(away.argmin(1)), pa.array(away.min(1))],
                                                 ["node", "home", "away"])

    common = nodes.where(F.size("vector") == usual).select("node", "vector", "copies")
    radii = np.zeros(len(centres))
    for row in common.mapInArrow(place, "node long, home long, away double").groupBy("home").agg(F.max("away")).collect():
        radii[row[0]] = row[1]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = distances(directions(batch.column("vector")), centres)
                home = away.argmin(1)
                visits = cells_to_visit(away, home, radii, reach)
                row, cell = np.nonzero(np.hstack([np.ones((len(home), 1), bool), visits]))
                cells = np.where(cell == 0, home[row], cell - 1)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(row)) for c in ("node", "vector", "copies")), pa.array(cells),
                     pa.array(cell > 0)], ["node", "vector", "copies", "cell", "visitor"])

    kind = vectors.schema[vector_col].dataType.simpleString()
    # Vectors of an unusual length share a cell of their own, numbered below zero.
    unusual = nodes.where(F.size("vector") != usual).select(
        "node", "vector", "copies", (-F.size("vector")).cast("long").alias("cell"), F.lit(False).alias("visitor"))
    sent = stored(common.mapInArrow(send, f"node long, vector {kind}, copies long, cell long, visitor boolean")
                  .union(unusual), "vector-cells")
    sizes = sent.groupBy("cell").agg(*(F.ceil(F.count_if(side) / block_rows).cast("int").alias(name) for side, name in (
        (~F.col("visitor"), "home_blocks"), (F.col("visitor"), "visitor_blocks"))))
    own = F.when(F.col("visitor"), F.col("home_blocks") + F.pmod(F.xxhash64("node"), "visitor_blocks")).otherwise(
        F.pmod(F.xxhash64("node"), "home_blocks")).cast("int")
    meets = F.sequence(F.lit(0), F.col("home_blocks") + F.when(F.col("visitor"), 0).otherwise(F.col("visitor_blocks")) - 1)
    met = (sent.join(F.broadcast(sizes), "cell").where("home_blocks > 0").withColumn("block", own)
           .withColumn("other", F.explode(meets))
           .select("cell", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"),
                   "node", "vector", "copies", "block"))
    found = stored(met.groupBy("cell", "low_block", "high_block").applyInArrow(
        _join(cosine), "a long, b long, links long"), "vector-links")

    groups = connected_components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    grouped = stored(nodes.select("key", "copies", "low", "node").join(groups, "node", "left").join(
        counts, F.col("node") == F.col("a"), "left").select(
        "key", "low", F.coalesce("component", "node").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "vector-groups")
    smallest = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    named = grouped.join(smallest, "component").select("key", "n_links", "component_id")
    out = rows.select("id", "key").join(named, "key", "left")
    return out.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
                      ).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
