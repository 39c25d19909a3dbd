"""One-layer LSTM classifier over daily sequences, scored and trained on Spark.

Forward pass, per sequence (h = c = 0 at the start, oldest step first)::

    f = s(Wf x + Uf h + bf)   i = s(Wi x + Ui h + bi)   o = s(Wo x + Uo h + bo)
    g = tanh(Wc x + Uc h + bc)   c = f*c + i*g   h = o*tanh(c)
    p = s(Wy h + by)

Scoring is an Arrow function of the sequence column: each batch is grouped by
sequence length and pushed through the recurrence as one matrix product per step.

Training is full-batch gradient descent.  Each epoch is one Spark job: every
partition returns its row count, loss sum and gradient sum (exact
back-propagation through time, derived by hand), and the sums are added up
by position in a Spark aggregation.  The mean is taken only after the total,
so the step equals the single-machine algorithm whatever the partitioning.
Equal sequences with equal labels have equal gradients: training counts them once,
before the first epoch, and multiplies.
Only the fixed-size weight vector ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLIP = 1e-7
GATES = ("f", "i", "o", "c")
ORDER = ("Wf", "Uf", "bf", "Wi", "Ui", "bi", "Wo", "Uo", "bo", "Wc", "Uc", "bc", "Wy", "by")
INIT_ORDER = ("Wf", "Uf", "Wi", "Ui", "Wo", "Uo", "Wc", "Uc", "Wy")
WEIGHTS_SCHEMA = "name string, i int, j int, value double"


def shapes(hidden: int, inputs: int) -> dict[str, tuple[int, ...]]:
    out: dict[str, tuple[int, ...]] = {}
    for g in GATES:
        out[f"W{g}"] = (hidden, inputs)
        out[f"U{g}"] = (hidden, hidden)
        out[f"b{g}"] = (hidden,)
    out["Wy"] = (1, hidden)
    out["by"] = (1,)
    return out


def init_weights(hidden: int = 16, inputs: int = 3, seed: int = 0,
                 scale: float = 0.1) -> dict[str, np.ndarray]:
    """Matrices from Normal(0, scale) drawn in the order Wf, Uf, Wi, Ui, Wo, Uo, Wc, Uc, Wy;
    every bias 0."""
    rng = np.random.default_rng(seed)
    sh = shapes(hidden, inputs)
    w = {name: rng.normal(0.0, scale, sh[name]) for name in INIT_ORDER}
    for name in ORDER:
        if name not in w:
            w[name] = np.zeros(sh[name])
    return {name: w[name] for name in ORDER}


def flatten(w: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([np.asarray(w[n], dtype=np.float64).reshape(-1) for n in ORDER])


def unflatten(vec: np.ndarray, hidden: int, inputs: int) -> dict[str, np.ndarray]:
    sh = shapes(hidden, inputs)
    out, pos = {}, 0
    for n in ORDER:
        size = int(np.prod(sh[n]))
        out[n] = np.asarray(vec[pos:pos + size], dtype=np.float64).reshape(sh[n])
        pos += size
    return out


def dims(w: dict[str, np.ndarray]) -> tuple[int, int]:
    hidden, inputs = w["Wf"].shape
    return int(hidden), int(inputs)


def weights_frame(spark: SparkSession, w: dict[str, np.ndarray]) -> DataFrame:
    rows = []
    for n in ORDER:
        a = np.asarray(w[n], dtype=np.float64)
        if a.ndim == 1:
            rows += [(n, int(i), 0, float(a[i])) for i in range(a.shape[0])]
        else:
            rows += [(n, int(i), int(j), float(a[i, j])) for i in range(a.shape[0])
                     for j in range(a.shape[1])]
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)


def weights_from_rows(rows, hidden: int, inputs: int) -> dict[str, np.ndarray]:
    sh = shapes(hidden, inputs)
    w = {n: np.zeros(sh[n]) for n in ORDER}
    for r in rows:
        a = w[r["name"]]
        if a.ndim == 1:
            a[r["i"]] = r["value"]
        else:
            a[r["i"], r["j"]] = r["value"]
    return w


def _sig(x: np.ndarray) -> np.ndarray:
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-x[pos]))
    e = np.exp(x[~pos])
    out[~pos] = e / (1.0 + e)
    return out


def forward(w: dict[str, np.ndarray], X: np.ndarray, keep: bool = False):
    """Probabilities for a batch ``X`` of shape (n, T, D); optionally the step cache."""
    n, T = X.shape[0], X.shape[1]
    H = w["Wf"].shape[0]
    h = np.zeros((n, H))
    c = np.zeros((n, H))
    cache = []
    for t in range(T):
        x = X[:, t, :]
        f = _sig(x @ w["Wf"].T + h @ w["Uf"].T + w["bf"])
        i = _sig(x @ w["Wi"].T + h @ w["Ui"].T + w["bi"])
        o = _sig(x @ w["Wo"].T + h @ w["Uo"].T + w["bo"])
        g = np.tanh(x @ w["Wc"].T + h @ w["Uc"].T + w["bc"])
        c_new = f * c + i * g
        tc = np.tanh(c_new)
        h_new = o * tc
        if keep:
            cache.append((x, h, c, f, i, o, g, tc))
        h, c = h_new, c_new
    p = _sig(h @ w["Wy"].T + w["by"]).reshape(-1)
    return (p, h, cache) if keep else p


def loss_and_grad_sums(w: dict[str, np.ndarray], X: np.ndarray, y: np.ndarray, times: np.ndarray | float = 1.0):
    """Sum of clipped log loss and of its gradient over a batch (not divided by n), each row counted ``times``."""
    p, h_last, cache = forward(w, X, keep=True)
    pc = np.clip(p, CLIP, 1 - CLIP)
    loss = float(-(times * (y * np.log(pc) + (1 - y) * np.log(1 - pc))).sum())
    g = {n: np.zeros_like(w[n], dtype=np.float64) for n in ORDER}
    clipped = (p < CLIP) | (p > 1 - CLIP)
    dz = np.where(clipped, 0.0, times * (p - y)).reshape(-1, 1)      # d loss / d output logit
    g["Wy"] += dz.T @ h_last
    g["by"] += dz.sum(axis=0)
    dh = dz @ w["Wy"]
    dc = np.zeros_like(dh)
    for x, h_prev, c_prev, f, i, o, gg, tc in reversed(cache):
        do = dh * tc
        dc = dc + dh * o * (1 - tc * tc)
        dzf = dc * c_prev * f * (1 - f)
        dzi = dc * gg * i * (1 - i)
        dzo = do * o * (1 - o)
        dzg = dc * i * (1 - gg * gg)
        for gate, dzg_ in (("f", dzf), ("i", dzi), ("o", dzo), ("c", dzg)):
            g[f"W{gate}"] += dzg_.T @ x
            g[f"U{gate}"] += dzg_.T @ h_prev
            g[f"b{gate}"] += dzg_.sum(axis=0)
        dh = dzf @ w["Uf"] + dzi @ w["Ui"] + dzo @ w["Uo"] + dzg @ w["Uc"]
        dc = dc * f
    return loss, g


def _by_length(seqs: pa.Array, inputs: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group the rows of a batch by sequence length: {T: (row positions, X)}."""
    lengths = np.array([0 if n is None else n for n in pc.list_value_length(seqs).to_pylist()],
                       dtype=np.int64)
    values = seqs.flatten().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = (np.cumsum(lengths) - lengths) * inputs
    out = {}
    for T in np.unique(lengths):
        idx = np.nonzero(lengths == T)[0]
        places = starts[idx, None] + np.arange(T * inputs)
        out[int(T)] = (idx, values[places].reshape(len(idx), int(T), inputs))
    return out


def score(df: DataFrame, w: dict[str, np.ndarray], seq_col: str = "seq",
          out_col: str = "p_lstm") -> DataFrame:
    """Add the LSTM probability of each row's sequence (no clipping).

    Only the sequences are handed to Python; the other columns stay in Spark.
    """
    weights = {k: np.asarray(v) for k, v in w.items()}
    _, inputs = dims(weights)

    @F.arrow_udf("double")
    def probability(seqs: pa.Array) -> pa.Array:
        p = np.empty(len(seqs))
        for idx, X in _by_length(seqs, inputs).values():
            p[idx] = forward(weights, X)
        return pa.array(p, pa.float64())

    return df.withColumn(out_col, probability(F.col(seq_col).cast("array<array<double>>")))


def gradient(df: DataFrame, w: dict[str, np.ndarray], seq_col: str = "seq",
             label_col: str = "label", times_col: str | None = None) -> tuple[int, float, dict[str, np.ndarray]]:
    """Row count, mean clipped log loss and its exact gradient over all rows of ``df``.

    ``times_col`` says how many rows each one stands for, by default itself.
    """
    weights = {k: np.asarray(v) for k, v in w.items()}
    hidden, inputs = dims(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, loss, total = 0, 0.0, np.zeros(flatten(weights).shape[0])
        for batch in batches:
            y_all, times = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "times"))
            for idx, X in _by_length(batch.column("seq"), inputs).values():
                l_, g_ = loss_and_grad_sums(weights, X, y_all[idx], times[idx])
                loss += l_
                total += flatten(g_)
                n += int(times[idx].sum())
        yield pa.RecordBatch.from_pydict({"n": [n], "loss": [loss],
                                          "grad": pa.array([total], pa.list_(pa.float64()))})

    parts = df.select(F.col(seq_col).cast("array<array<double>>").alias("seq"),
                      F.col(label_col).cast("double").alias("label"),
                      (F.col(times_col) if times_col else F.lit(1)).cast("long").alias("times")).mapInArrow(
        run, "n long, loss double, grad array<double>")
    summed = (parts.select("n", "loss", F.posexplode("grad").alias("pos", "g"))
              .groupBy("pos").agg(F.sum("g").alias("g"), F.sum("n").alias("n"),
                                  F.sum("loss").alias("loss")))
    rows = summed.collect()
    if not rows or not rows[0]["n"]:
        raise ValueError("no rows to train on")
    vec = np.zeros(len(rows))
    for r in rows:
        vec[r["pos"]] = r["g"]
    n_total = int(rows[0]["n"])
    loss_total = float(rows[0]["loss"])
    return n_total, loss_total / n_total, unflatten(vec / n_total, hidden, inputs)


def count_equal(df: DataFrame, seq_col: str = "seq", label_col: str = "label") -> DataFrame:
    """Equal sequences with equal labels once, with their number ``_times``."""
    return df.groupBy(seq_col, label_col).agg(F.count("*").alias("_times"))


def train(df: DataFrame, w: dict[str, np.ndarray], epochs: int = 5, lr: float = 0.01,
          seq_col: str = "seq", label_col: str = "label", counted: DataFrame | None = None):
    """Full-batch gradient descent: each epoch is exactly one step on the mean loss.

    Returns the final weights and the loss before the last step.  ``counted`` may hold what
    ``count_equal`` made of ``df``.
    """
    data = count_equal(df, seq_col, label_col).persist() if counted is None else counted
    try:
        current = {k: np.array(v, dtype=np.float64) for k, v in w.items()}
        last_loss = None
        for _ in range(epochs):
            _, last_loss, g = gradient(data, current, seq_col, label_col, "_times")
            current = {k: current[k] - lr * g[k] for k in ORDER}
        return current, last_loss
    finally:
        if counted is None:
            data.unpersist()


def gradient_rows(spark: SparkSession, g: dict[str, np.ndarray], loss: float,
                  value_name: str = "grad", loss_name: str = "loss") -> DataFrame:
    wf = weights_frame(spark, g).withColumnRenamed("value", value_name)
    return wf.withColumn(loss_name, F.lit(loss))
