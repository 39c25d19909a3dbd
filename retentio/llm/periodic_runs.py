"""Stretches of words that repeat with a period, and texts without the repetitions.

A run is a stretch of words with smallest period q, at least 2 q long, that cannot be
extended.  Words are read into a suffix automaton.  The states on the way from a prefix
to the root stand for its suffixes, and each remembers where its strings last ended.
Reading a word recolours that way with the new end.  As in a link-cut tree, the way
falls into few segments of one colour, which are taken off and replaced as wholes; here
they lie on stacks, one for each heavy chain of the tree.  If the strings of a segment
are at least as long as the distance from their previous end to the new one, they form
a square.  Its left end and distance name a run, which the last such word extends.

Only words in repeated groups of words can lie in a run, so only those are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.common import mix, span_hashes, text_key, word_spans


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """For each state its link and longest string, and the state of each prefix; 0 is the root."""
    link, longest, steps, prefixes = [-1], [0], [{}], []
    last = 0
    for word in words:
        state, new = last, len(link)
        last = new
        prefixes.append(new)
        longest.append(longest[state] + 1)
        steps.append({})
        link.append(0)
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state < 0:
            continue
        target = steps[state][word]
        if longest[target] > longest[state] + 1:
            split = len(link)
            longest.append(longest[state] + 1)
            steps.append(steps[target].copy())
            link.append(link[target])
            link[target] = split
            while state >= 0 and steps[state].get(word) == target:
                steps[state][word] = split
                state = link[state]
            target = split
        link[new] = target
    return link, longest, prefixes


def chain_heads(link: list[int], longest: list[int]) -> list[int]:
    """The topmost state of the heavy chain of each state."""
    order = np.argsort(longest, kind="stable").tolist()
    below, heavy = [1] * len(link), [-1] * len(link)
    for state in reversed(order[1:]):
        up = link[state]
        below[up] += below[state]
        if heavy[up] < 0 or below[state] > below[heavy[up]]:
            heavy[up] = state
    heads = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            heads[state] = heads[link[state]]
    return heads


def squares_to_runs(words: list[int]) -> dict[tuple[int, int], int]:
    """The last word of each run of ``words``, by its (start, period)."""
    link, longest, prefixes = suffix_automaton(words)
    heads = chain_heads(link, longest)
    segments: dict[int, list[tuple[int, int]]] = {}  # by chain: (longest string, last end), shortest on top
    runs = {}
    for end, state in enumerate(prefixes):
        known = -1
        while state > 0:
            head, length, shared = heads[state], longest[state], 0
            stack = segments.setdefault(head, [])
            nearest = stack[-1][1] if stack else -1
            while stack and shared < length:
                reach, before = stack[-1]
                if reach <= length:
                    stack.pop()
                shared = min(reach, length)
                # A segment that goes on from the chain below counts with its longest string, met there.
                if shared >= end - before and before != known:
                    runs[before - shared + 1, end - before] = end
            stack.append((length, end))
            state, known = link[head], nearest
    return runs


def repeated_zones(words: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches covered by groups of ``size`` words that occur more than once."""
    count = len(words) - size + 1
    if count < 2:
        return []
    groups = np.zeros(count, np.uint64)
    for i in range(size):
        groups = mix(groups * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count])
    order = np.argsort(groups)
    same = groups[order[1:]] == groups[order[:-1]]
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.union1d(order[1:][same], order[:-1][same])
    edges[again] += 1
    edges[again + size] -= 1
    covered = np.diff(np.concatenate([[0], np.cumsum(edges) > 0]).astype(np.int8))
    return list(zip(np.flatnonzero(covered == 1).tolist(), np.flatnonzero(covered == -1).tolist()))


def periodic_runs(words: np.ndarray, least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` words, by start and period.

    ``words`` holds 64-bit hashes.  A run of length n and period q holds n - q words
    twice, which are at least half of ``least``.
    """
    found = []
    for start, end in repeated_zones(words, (least + 1) // 2):
        if end - start >= least:
            ids = np.unique(words[start:end], return_inverse=True)[1].tolist()
            found += [(start + a, b - a + 1, q) for (a, q), b in squares_to_runs(ids).items() if b - a + 1 >= least]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(least: int):
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_runs, texts = [], []
            for text in batch.column("text").to_pylist():
                data = np.frombuffer(text, np.uint8)
                runs = periodic_runs(span_hashes(data, *word_spans(data)), least)
                words = text.split()
                if runs:
                    edges = np.zeros(len(words) + 1, np.int64)
                    start, length, period = np.array(runs).T
                    np.add.at(edges, start + period, 1)
                    np.add.at(edges, start + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                all_runs.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array(all_runs, run_type), pa.array(texts, pa.binary())],
                ["id", "key", "runs", "collapsed"])
    return run


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """Find the periodic runs of every text and leave one period of each.

    Returns per input row: id, key (of the text), runs (start, length and smallest
    period in words, by start and period) and collapsed, the words that no run holds
    after its first period, joined by one space.  Runs are at least ``least`` words
    and two periods long.  Words are runs of bytes other than ASCII white space and
    are compared with case.  A null or blank text has no runs and collapses to an
    empty one.  Repeated rows are each returned.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), text_key(docs[text_col]).alias("key"),
                        F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text"))
    found = texts.mapInArrow(_collapsed(least), f"id {kind}, key long, runs array<struct<start:long,length:long,"
                                                "period:long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
