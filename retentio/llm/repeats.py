"""Long passages that occur more than once, found with column-wise suffix sorting.

Every window of ``window`` bytes has an anchor: the place of the smallest hash of
32 bytes inside it.  Equal windows have equal anchors at equal places, so passages
can be compared anchor by anchor, and lined up on it.  The texts around one anchor
form a collection.  Its suffixes are sorted by inserting one symbol per text each
round, from the last column to the first: each round updates the order of the texts
(the column of the collection's Burrows-Wheeler transform) and the lengths of the
prefixes that neighbours share.  A window is repeated where a neighbour shares
``window`` bytes.  Because equal windows stand in the same column, only the newest
column has to be kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.common import span_hashes, stored, text_key

ANCHOR = 32
_PIECE = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)
_CELL = "struct<hash: bigint, content: bigint, low: int, before: int, more: int>"


def find_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: hash, content hash, first window, its distance to the anchor, more windows."""
    found = []
    for at in range(0, len(data) - window + 1, _PIECE):
        part = data[at:at + _PIECE + window - 1]
        starts = np.arange(len(part) - ANCHOR + 1)
        hashes = span_hashes(part, starts, starts + ANCHOR)
        low = hashes & ~_PLACE | starts.astype(np.uint64)
        width, reach = 1, window - ANCHOR + 1
        while width < reach:
            step = min(width, reach - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        anchor = (low & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        anchor = anchor[first]
        found.append((hashes[anchor], span_hashes(part, first, last + window), first + at, anchor - first, last - first))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 5


def repeated_windows(texts: list[bytes], group: np.ndarray, before: np.ndarray, window: int) -> np.ndarray:
    """For each text and column, whether the window that starts there occurs in another text of its group.

    Column ``window - ANCHOR`` holds the anchor; text i begins ``before[i]`` columns earlier.
    """
    reach, count = window - ANCHOR, len(texts)
    columns = np.zeros((reach + window, count), np.uint16)
    for i, text in enumerate(texts):
        columns[reach - before[i]:reach - before[i] + len(text), i] = np.frombuffer(text, np.uint8).astype(np.uint16) + 1
    repeated = np.zeros((count, reach + 1), bool)
    order = np.argsort(group, kind="stable")
    shared = np.zeros(count + 1, np.int32)
    groups = group[order].astype(np.int64) * 512
    for column in range(reach + window - 1, -1, -1):
        symbol = groups + columns[column][order]
        place = np.argsort(symbol, kind="stable")
        symbol, order = symbol[place], order[place]
        same = np.flatnonzero(symbol[1:] == symbol[:-1]) + 1
        fresh = np.zeros(count + 1, np.int32)
        if len(same):
            between = np.stack([place[same - 1], place[same]], 1).ravel() + 1
            fresh[same] = np.minimum.reduceat(shared, between)[::2] + 1
        # A text has no neighbour in its group yet: before the first round all share everything, which is nothing.
        shared = fresh
        if column <= reach:
            repeated[order, column] = np.maximum(shared[:-1], shared[1:]) >= window
    return repeated


def _runs(flags: np.ndarray) -> list[dict]:
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]


def _mark(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for text in batch.column("text").to_pylist():
                hashes, content, *rest = find_anchors(np.frombuffer((text or "").encode(), np.uint8), window)
                cells.append(pa.StructArray.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(content.view(np.int64)),
                     *(pa.array(x.astype(np.int32)) for x in rest)], ["hash", "content", "low", "before", "more"]))
            offsets = np.concatenate([[0], np.cumsum([len(c) for c in cells])]).astype(np.int32)
            if cells:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("key"),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(cells))], ["id", "key", "cells"])
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cells in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                data = text.encode()
                yield pa.RecordBatch.from_pylist(
                    [c | {"text": data[c["low"]:c["low"] + c["more"] + window]} for c in cells],
                    pa.schema([("hash", pa.int64()), ("content", pa.int64()), ("n", pa.int64()), ("before", pa.int32()),
                               ("more", pa.int32()), ("text", pa.binary())]))
    return run


def _sort_collections(window: int, most_texts: int):
    """Sort whole groups of one anchor together, about ``most_texts`` texts at a time."""
    def solve(rows: list[dict]) -> pa.RecordBatch:
        group = np.unique([r["hash"] for r in rows], return_inverse=True)[1]
        before = np.array([r["before"] for r in rows])
        found = repeated_windows([r["text"] for r in rows], group, before, window)
        out = []
        for row, flags in zip(rows, found):
            first = window - ANCHOR - row["before"]
            own = flags[first:first + row["more"] + 1]
            runs = _runs(own | (row["n"] > 1))
            if runs:
                out.append({"hash": row["hash"], "content": row["content"], "runs": runs})
        return pa.RecordBatch.from_pylist(out, pa.schema([
            ("hash", pa.int64()), ("content", pa.int64()),
            ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if len(held) >= most_texts and row["hash"] != held[-1]["hash"]:
                    yield solve(held)
                    held = []
                held.append(row)
        if held:
            yield solve(held)
    return run


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                starts = np.arange(row["more"] + 1)
                own = span_hashes(np.frombuffer(row["text"], np.uint8), starts, starts + window).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "hash": np.full(len(starts), row["hash"]), "content": np.full(len(starts), row["content"]),
                    "place": starts.astype(np.int32), "n": np.full(len(starts), row["n"]), "window": own})
    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, kept, at, removed = (text or "").encode(), [], 0, []
                for first, last in sorted((s["first"], s["last"] + window) for s in spans or ()):
                    if removed and first <= removed[-1]["end"]:
                        removed[-1]["end"] = max(last, removed[-1]["end"])
                    else:
                        removed.append({"start": first, "end": last})
                for span in removed:
                    kept.append(data[at:span["start"]])
                    at = span["end"]
                kept = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(kept), removed, hashlib.sha256(kept).hexdigest(), kept))
            n, gone, spans, digest, kept = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(digest, pa.string()), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "removed", "kept_sha256", "kept"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 200,
                   most_texts: int = 20_000) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that starts anywhere else too.

    Returns per input row: id, n_bytes, n_removed, removed (maximal runs as start
    and end), kept_sha256 and kept (the remaining bytes).  Strings are judged on
    the input as given, within one text or across texts, and never run from one
    text into the next.  Null and short texts lose nothing; repeated rows count as
    separate texts.  Anchors with more than ``most_texts`` different surroundings
    are settled by counting the windows themselves, which needs no collection.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), text_key(docs[text_col]).alias("key"), docs[text_col].alias("text"))
    marks = stored(texts.mapInArrow(_mark(window), f"id {id_type}, key long, cells array<{_CELL}>"), "anchors")
    cells = marks.select("id", "key", F.explode("cells").alias("cell")).select("id", "key", "cell.*")

    recurring = cells.groupBy("hash").count().where("count > 1").select("hash")
    different = stored(cells.join(recurring, "hash").groupBy("hash", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "key", "low", "before", "more")).alias("source")), "surroundings")
    wanted = different.groupBy(F.col("source.id").alias("of_id"), F.col("source.key").alias("of_key")).agg(
        F.collect_list(F.struct("hash", "content", "n", "source.low", "source.before", "source.more")).alias("wanted"))
    one_each = texts.join(wanted, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("key") == F.col("of_key")))
    around = one_each.select("text", "wanted").mapInArrow(
        _cut(window), "hash long, content long, n long, before int, more int, text binary")

    crowded = different.groupBy("hash").count().where(F.col("count") > most_texts).select("hash")
    runs = "hash long, content long, runs array<struct<first: int, last: int>>"
    sorted_runs = (around.join(crowded, "hash", "left_anti").repartition("hash").sortWithinPartitions("hash")
                   .mapInArrow(_sort_collections(window, most_texts), runs))
    windows = around.join(crowded, "hash").mapInArrow(
        _windows(window), "hash long, content long, place int, n long, window long")
    often = windows.groupBy("hash", "window").agg(F.sum("n").alias("total")).where("total > 1").drop("total")
    counted_runs = windows.join(often, ["hash", "window"]).groupBy("hash", "content").agg(
        F.collect_set(F.struct(F.col("place").alias("first"), F.col("place").alias("last"))).alias("runs"))
    repeated = stored(sorted_runs.union(counted_runs), "repeated-runs")

    spans = (cells.join(repeated, ["hash", "content"]).select("id", "key", "low", F.explode("runs").alias("run"))
             .groupBy(F.col("id").alias("of_id"), F.col("key").alias("of_key")).agg(F.collect_set(F.struct(
                 (F.col("low") + F.col("run.first")).alias("first"), (F.col("low") + F.col("run.last")).alias("last")))
                 .alias("spans")))
    judged = texts.join(spans, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("key") == F.col("of_key")), "left")
    return judged.select("id", "text", "spans").mapInArrow(
        _remove(window), f"id {id_type}, n_bytes long, n_removed long, removed array<struct<start: bigint, end: bigint>>, "
                         "kept_sha256 string, kept binary")
