"""Helpers shared by the corpus operators: stored results, row keys, word hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.session import fresh_work_path

_RNG = np.random.default_rng(20240229)
#: A random value per byte and an odd base: a word's hash is sum(value[byte] * base**place).
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = int(_RNG.integers(1, 2**62)) * 2 + 1
_PIECE = 1 << 16
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _powers(base: int) -> np.ndarray:
    out = np.full(_PIECE, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then survive lost executors without repeating earlier ones, so the
    shuffle files behind the table are freed as soon as it is written.
    """
    spark, path = df.sparkSession, fresh_work_path(df.sparkSession, name)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A cheap key that tells rows with one id but different texts apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def without_rows(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` less the rows named by ``dropped`` (columns id, key), all columns kept.

    Spark broadcasts the dropped keys if they prove small and merges otherwise.
    """
    rows = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"),
                       text_key(docs[text_col]).alias("key"))
    gone = dropped.select(F.col("id").alias("gone_id"), F.col("key").alias("gone_key"))
    match = F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("gone_key"))
    return rows.join(gone, match, "left_anti").select("row.*")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each bit depends on all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for every span, from running sums."""
    total, base = np.zeros(len(data) + 1, np.uint64), np.uint64(0)
    factor = 1
    for at in range(0, len(data), _PIECE):
        part = data[at:at + _PIECE]
        sums = np.cumsum(_BYTE_VALUES[part] * _UP[:len(part)] * np.uint64(factor))
        total[at + 1:at + 1 + len(part)] = sums + base
        base = total[at + len(part)]
        factor = factor * pow(_BASE, _PIECE, 2**64) % 2**64
    down = _DOWN[starts % _PIECE]
    if len(data) > _PIECE:
        step = pow(_BASE, -_PIECE, 2**64)
        jumps = np.array([pow(step, i, 2**64) for i in range(len(data) // _PIECE + 1)], np.uint64)
        down = down * jumps[starts // _PIECE]
    return mix((total[ends] - total[starts]) * down + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a whole text in order, A-Z lower-cased."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    return span_hashes(data, *word_spans(data))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of ``size`` consecutive words; fewer words make one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n])
    return np.unique(out)
