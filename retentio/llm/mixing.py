"""Mixing documents to target domain weights with soft domain membership.

A classifier taught by a labelled table gives every document a probability for
each domain.  A document then counts towards all domains in those shares, and its
rate says how often it is to appear.  The rates are the nonnegative solution of a
least-squares fit of the expected tokens per domain to their targets, found by
accelerated projected gradient steps.  A step needs only the domain totals from the
cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.common import stored, text_key, word_spans

FEATURES = 2048


def byte_features(text: str | None) -> tuple[np.ndarray, int]:
    """Hashed three-byte frequencies (unit length) and the number of words of a whole text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    code = data.astype(np.uint32)
    triples = (code[:-2] * 0x9E3779B1 + code[1:-1] * 0x85EBCA6B + code[2:] * 0xC2B2AE35).astype(np.uint32)
    counts = np.sqrt(np.bincount(triples >> 21, minlength=FEATURES)).astype(np.float32)
    return counts / max(float(np.linalg.norm(counts)), 1.0), len(word_spans(data)[0])


@dataclass
class DomainModel:
    """Softmax weights over byte features, and the (momentum, gradient) steps taken so far.

    After a fit, ``misses`` holds by how much of its target each domain's expected
    tokens exceed (or, if negative, fall short of) it.
    """

    domains: list[str]
    weights: np.ndarray
    steps: list[tuple[float, np.ndarray]] = field(default_factory=list)
    least_rate: float = 0.0
    misses: dict[str, float] = field(default_factory=dict)

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        z = features @ self.weights[:-1] + self.weights[-1]
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Rates after all steps; each step ends on the allowed side of the bound."""
        rate = before = np.ones(len(posteriors))
        for momentum, step in self.steps:
            ahead = rate + momentum * (rate - before)
            rate, before = np.maximum(self.least_rate, ahead - posteriors @ step), rate
        return rate


def fit_classifier(features: np.ndarray, labels: np.ndarray, domains: list[str], rounds: int = 300) -> DomainModel:
    wanted = np.eye(len(domains), dtype=np.float32)[labels]
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    theta = np.zeros((x.shape[1], len(domains)), np.float32)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        slope = x.T @ (DomainModel(domains, theta).posteriors(features) - wanted) / len(x) + 1e-5 * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return DomainModel(domains, theta)


def train_classifier(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     most_rows: int = 4000) -> DomainModel:
    """Learn domains from ``labelled`` (columns id, domain), at most ``most_rows`` of its rows.

    Rows without an id or a domain teach nothing.  With no labelled document there
    is a single domain, ``all``.
    """
    chosen = (labelled.select(F.col("id").alias("label_id"), "domain").dropna().distinct()
              .orderBy(F.xxhash64("label_id"), "label_id", "domain").limit(most_rows))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(
        chosen, F.col("id") == F.col("label_id")).select("domain", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [byte_features(t)[0].tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("domain"), pa.array(found, pa.binary())],
                                             ["domain", "features"])

    table = rows.mapInArrow(run, "domain string, features binary").toArrow()
    if not len(table):
        return DomainModel(["all"], np.zeros((FEATURES + 1, 1), np.float32))
    domains, labels = np.unique(table.column("domain").to_pylist(), return_inverse=True)
    features = np.stack([np.frombuffer(x, np.float32) for x in table.column("features").to_pylist()])
    return fit_classifier(features, labels, domains.tolist())


def memberships(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, key (of the text), n_tokens (its words) and a probability for each domain."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            features, words = zip(*map(byte_features, batch.column("text").to_pylist()))
            shares = model.posteriors(np.stack(features)).astype(float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array(words, pa.int64()), pa.array(list(shares))],
                ["id", "key", "n_tokens", "posteriors"])

    rows = docs.select(docs[id_col].alias("id"), text_key(docs[text_col]).alias("key"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, key long, n_tokens long, posteriors array<double>")


def expected_totals(members: DataFrame, model: DomainModel) -> np.ndarray:
    """Expected tokens of each domain at the model's present rates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(model.domains))
        for batch in batches:
            if len(batch):
                shares = batch.column("posteriors").flatten().to_numpy().reshape(len(batch), -1)
                total += (model.rates(shares) * batch.column("n_tokens").to_numpy()) @ shares
        yield pa.RecordBatch.from_pydict({"domain": np.arange(len(total)), "tokens": total})

    sums = members.select("n_tokens", "posteriors").mapInArrow(run, "domain long, tokens double")
    out = np.zeros(len(model.domains))
    for row in sums.groupBy("domain").agg(F.sum("tokens").alias("tokens")).collect():
        out[row["domain"]] = row["tokens"]
    return out


def smoothed_targets(totals: dict[str, float], power: float, held: set[str] = frozenset()) -> dict[str, float]:
    """Targets in proportion to total**power, scaled so that no domain shrinks; ``held`` ones stay as they are."""
    free = {d: t for d, t in totals.items() if t > 0 and d not in held}
    most = max(free.values(), default=1.0)
    return {d: t * (most / t) ** (1 - power) if d in free else t for d, t in totals.items()}


def fit_rates(members: DataFrame, model: DomainModel, targets: dict[str, float], least_rate: float = 0.0,
              tolerance: float = 1e-3, most_steps: int = 500) -> DomainModel:
    """The model with the steps that bring expected domain tokens to ``targets``.

    Each squared miss is weighed by the domain's size, so a full step never
    overshoots.  The fit ends when every miss is within ``tolerance`` of its
    domain's size, or when steps move no domain by a tenth of that any more:
    targets that the least rate puts out of reach are then approached to within a few
    percent of the closest totals possible (closer with a smaller ``tolerance``, which
    takes more steps), and ``model.misses`` tells what remains.  It raises if
    ``most_steps`` do not suffice.  A domain without a target is to vanish.
    """
    model.steps, model.least_rate = [], least_rate
    wanted = np.array([targets.get(d, 0.0) for d in model.domains])
    now = before = expected_totals(members, model)
    size, pace, still = np.maximum(now, 1.0), 1.0, 0
    while np.abs((now - wanted) / size).max() > tolerance and still < 3:
        if len(model.steps) == most_steps:
            raise RuntimeError(f"rates did not settle in {most_steps} steps")
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        momentum = (pace - 1) / faster
        ahead = now + momentum * (now - before)
        model.steps.append((momentum, (ahead - wanted) / size))
        now, before = expected_totals(members, model), now
        worse = (((now - wanted)**2 - (before - wanted)**2) / size).sum() > 0
        pace = 1.0 if worse else faster
        still = still + 1 if np.abs((now - before) / size).max() <= tolerance / 10 else 0
    model.misses = {d: float(n / w - 1) for d, n, w in zip(model.domains, now, wanted) if w > 0}
    return model


def document_rates(members: DataFrame, model: DomainModel) -> DataFrame:
    """``members`` with the most probable domain and the rate of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                shares = batch.column("posteriors").flatten().to_numpy().reshape(len(batch), -1)
                names = pa.array([model.domains[i] for i in shares.argmax(1)])
                yield pa.RecordBatch.from_arrays([*batch.columns, names, pa.array(model.rates(shares))],
                                                 [*batch.schema.names, "domain", "rate"])

    kinds = ", ".join(f"{c} {t}" for c, t in members.dtypes)
    return members.mapInArrow(run, f"{kinds}, domain string, rate double")


def copies(rate: Column, id_col: Column, key: Column) -> Column:
    """A whole number of copies whose expectation is the rate, the same in every run."""
    chance = F.pmod(F.xxhash64(id_col, key, F.lit("copies")), F.lit(1_000_000)) / 1e6
    return F.floor(rate + chance).cast("int")


def mix(docs: DataFrame, labelled: DataFrame, targets: Callable[[dict[str, float]], dict[str, float]],
        least_rate: float = 0.0, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DomainModel]:
    """Memberships of all documents and a model whose rates bring the domains to their targets.

    ``targets`` gets the present tokens of each domain and returns the wanted ones.
    With a ``least_rate`` of 1 no document is dropped.
    """
    model = train_classifier(docs, labelled, id_col, text_col)
    members = stored(memberships(docs, model, id_col, text_col), "memberships")
    totals = dict(zip(model.domains, expected_totals(members, model).tolist()))
    return members, fit_rates(members, model, targets(totals), least_rate)


def repeat_documents(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every row as often as its rate says, all columns kept and no text shuffled."""
    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        features = [byte_features(t)[0] for t in texts.to_pylist()]
        return pa.array(model.rates(model.posteriors(np.stack(features)).astype(float)) if features else [],
                        pa.float64())

    rows = docs.select(F.struct("*").alias("row"), rate(docs[text_col]).alias("rate"), docs[id_col].alias("id"),
                       text_key(docs[text_col]).alias("key"))
    number = copies(F.col("rate"), F.col("id"), F.col("key"))
    return rows.select(F.explode(F.array_repeat("row", number)).alias("row")).select("row.*")
