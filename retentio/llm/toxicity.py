"""Toxic sentences found by multiple-instance learning.

Only whole documents are labelled.  A document counts as toxic if at least one of
its sentences is, so its score is the noisy-or of its sentences' scores:
1 - product(1 - p).  Fitting that to the document labels teaches the sentence
scorer, which then also tells where the offending sentences stand.  Only sentences
with a telling word or stem have a score; all others together count as one, so that
a text does not grow toxic by its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.common import span_hashes, stored, text_key

#: A word counts by itself and by its first bytes, so that inflected forms share what they teach.
STEMS = (4, 5, 6)


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_IN_WORD = _table(bytes(c for c in range(256) if c >= 128 or chr(c).isalnum()))
_ENDS = _table(b".!?\n")


def sentence_features(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and stems, their sentences' numbers (ascending) and the byte after each sentence."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IN_WORD[data]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    stops = np.append(np.flatnonzero(_ENDS[data]) + 1, len(data))
    sentence = np.searchsorted(stops, starts, "right")
    spans = [span_hashes(data, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in STEMS]
    words = np.stack([span_hashes(data, starts, ends), *spans], 1).ravel()
    return words, np.repeat(sentence, 1 + len(STEMS)), stops


@dataclass
class SentenceModel:
    """Weights of known words and stems (sorted hashes) and the log-odds of all text without any."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def look_up(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Known features, the places of their sentences (from 1; 0 is the rest), these sentences, all stops."""
        features, sentence, stops = sentence_features(text)
        at = np.minimum(np.searchsorted(self.known, features), max(len(self.known) - 1, 0))
        hit = self.known[at] == features if len(self.known) else np.zeros(len(features), bool)
        telling, place = np.unique(sentence[hit], return_inverse=True)
        return at[hit], place + 1, telling, stops

    def log_odds(self, features: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        return self.bias + np.bincount(sentence, self.weights[features], count)


def noisy_or(log_odds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per document, minus the log of the chance that no sentence is toxic."""
    return np.add.reduceat(np.logaddexp(0, log_odds), starts)


def fit(known: np.ndarray, features: list[np.ndarray], sentences: list[np.ndarray], counts: np.ndarray,
        labels: np.ndarray, rounds: int = 200, rate: float = 0.1, decay: float = 1e-4) -> SentenceModel:
    """Fit sentence weights to document labels by full-batch Adam on the noisy-or likelihood."""
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    ids = np.concatenate(features).astype(np.int64)
    of = np.concatenate([s + a for s, a in zip(sentences, starts)]).astype(np.int64)
    doc, size, total = np.repeat(np.arange(len(labels)), counts), len(known), int(counts.sum())
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    theta = np.append(np.zeros(size), np.log(share / counts.mean()))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, rounds + 1):
        z = theta[-1] + np.bincount(of, theta[ids], total)
        nothing = noisy_or(z, starts)
        toxic = np.where(labels == 1, 1 / np.expm1(np.clip(nothing, 1e-9, 500)), -1.0) / len(labels)
        slope = toxic[doc] / (1 + np.exp(-np.clip(z, -500, 500)))
        gradient = np.append(np.bincount(ids, slope[of], size), slope.sum()) - decay * np.append(theta[:-1], 0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta = theta + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return SentenceModel(known, theta[:-1], float(theta[-1]))


def fit_telling(known: np.ndarray, features: list[np.ndarray], sentences: list[np.ndarray],
                labels: np.ndarray, least_lift: float = 0.1) -> SentenceModel:
    """Fit, then fit again on the features that lift a sentence by ``least_lift`` of the way to even odds.

    The others are common words found with toxic ones.  In a long clean text they
    would let very many sentences add their small chances.
    """
    first = fit(known, features, sentences, np.array([1 + len(np.unique(s)) for s in sentences]), labels)
    keep = first.weights > least_lift * max(-first.bias, 0)
    number, left, places, counts = np.cumsum(keep) - 1, [], [], []
    for ids, sentence in zip(features, sentences):
        telling, place = np.unique(sentence[keep[ids]], return_inverse=True)
        left.append(number[ids[keep[ids]]])
        places.append(place + 1)
        counts.append(1 + len(telling))
    return fit(known[keep], left, places, np.array(counts), labels)


def telling_features(rows: DataFrame, least_rows: int = 4, least_z: float = 5.0, most: int = 50_000) -> np.ndarray:
    """Sorted hashes of words and stems clearly more common in toxic documents (columns text, label)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                found = np.unique(sentence_features(text.as_py())[0])
                yield pa.RecordBatch.from_pydict({"feature": found.view(np.int64),
                                                  "label": np.full(len(found), label, np.int32)})

    share = rows.agg(F.avg("label")).first()[0]
    if not share or share == 1:
        return np.zeros(0, np.uint64)
    z = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    told = (rows.mapInArrow(run, "feature long, label int").groupBy("feature")
            .agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).where(F.col("n") >= least_rows)
            .withColumn("z", z).where(F.col("z") >= least_z).orderBy(F.desc("z"), "feature").limit(most))
    return np.sort(told.select("feature").toArrow().column(0).to_numpy().view(np.uint64))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", most_rows: int = 8000) -> SentenceModel:
    """Fit the model on at most ``most_rows`` labelled documents, chosen by a hash of their ids.

    Rows without a label or an id teach nothing.  Without labelled documents of
    both kinds every text scores alike, near 0.
    """
    chosen = (labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label"))
              .where("label_id is not null and label in (0, 1)").distinct()
              .orderBy(F.xxhash64("label_id"), "label_id", "label").limit(most_rows))
    rows = stored(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(
        chosen, F.col("id") == F.col("label_id")).select("text", "label"), "toxicity-examples")
    known = telling_features(rows)
    if not len(known):
        return SentenceModel(known, np.zeros(0), -10.0)
    blank = SentenceModel(known, np.zeros(len(known)), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blank.look_up(t)[:2] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("label"), "features": pa.array([f.tolist() for f, _ in found], pa.list_(pa.int64())),
                "sentences": pa.array([s.tolist() for _, s in found], pa.list_(pa.int64()))})

    table = rows.mapInArrow(run, "label int, features array<long>, sentences array<long>").toArrow()
    features, sentences = ([np.array(x, np.int64) for x in table.column(c).to_pylist()] for c in ("features", "sentences"))
    return fit_telling(known, features, sentences, table.column("label").to_numpy())


def score(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text",
          report_from: float = 0.5) -> DataFrame:
    """Score every whole text and locate its offending sentences.

    Returns id, key (of the text), score in [0, 1] and ``sentences``: text and
    score of each sentence that scores at least ``report_from`` by itself.  A null
    or empty text scores like any other without telling words.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    spans = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, located = [], []
            for text in batch.column("text").to_pylist():
                features, sentence, telling, stops = model.look_up(text)
                z = model.log_odds(features, sentence, 1 + len(telling))
                scores.append(float(-np.expm1(-noisy_or(z, np.array([0]))[0])))
                bad = np.flatnonzero(z[1:] >= np.log(report_from / (1 - report_from)))
                data = (text or "").encode("utf-8", "surrogatepass") if len(bad) else b""
                located.append([{"text": data[stops[i - 1] if i else 0:stops[i]].decode("utf-8", "replace").strip(),
                                 "score": float(1 / (1 + np.exp(-odds)))} for i, odds in zip(telling[bad], z[1:][bad])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array(scores, pa.float64()), pa.array(located, spans)],
                ["id", "key", "score", "sentences"])

    rows = docs.select(docs[id_col].alias("id"), text_key(docs[text_col]).alias("key"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, key long, score double, "
                                "sentences array<struct<text: string, score: double>>")
