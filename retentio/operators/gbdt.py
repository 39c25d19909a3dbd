"""Gradient-boosted trees on the static features, with Spark ML.

Missing averages (no successful payment in the window) are marked with a
sentinel below every real amount, so a split can separate "no payment" from
any amount; every other feature is never NULL.

Trees see only the bin of a value, so training rows with the same bins and label are
counted together and learned from as one weighted row.  Every row takes part, while a
boosting round reads only the different ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators.features import STATIC_FEATURES
from retentio.sources.snapshots import stored

MISSING = -1.0
DEFAULT_PARAMS = {"max_depth": 5, "learning_rate": 0.1, "max_iter": 100,
                  "min_samples_leaf": 20, "max_bins": 255, "seed": 7}
_KNOWN = set(DEFAULT_PARAMS)
#: Different training rows that make a task of a boosting round worth its start.
GROUPS_PER_TASK = 10_000


def model_inputs(df: DataFrame, features: list[str] = STATIC_FEATURES) -> DataFrame:
    """Feature columns as doubles with NULL marked by the missing sentinel."""
    return df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(f"_x_{c}")
                            for c in features])


def bin_edges(data: DataFrame, columns: list[str], max_bins: int) -> list[list[float]]:
    """Edges that part each column into at most about ``max_bins`` bins.

    A column with few values gets an edge between any two of them.  Any other is cut at
    its quantiles, and a value that fills several of those has a bin to itself.
    """
    # One aggregation for all columns: an aggregate for each column would make every row slow to read.
    values = F.posexplode(F.array(*columns)).alias("at", "value")
    different = stored(data.select(values).distinct(), "different_values")
    sizes = dict(different.groupBy("at").agg(F.approx_count_distinct("value", 0.02)).collect())
    many = [c for i, c in enumerate(columns) if sizes.get(i, 0) > max_bins]
    found = {c: [] for c in columns}
    for r in different.where(F.col("at").isin([i for i, c in enumerate(columns) if c not in many])).collect():
        found[columns[r["at"]]].append(r["value"])
    edges = {}
    for c, seen in found.items():
        seen = np.sort(seen)
        edges[c] = (seen[1:] + seen[:-1]) / 2 if len(seen) > 1 else [0.0]
    if many:
        shares = [i / max_bins for i in range(1, max_bins)]
        for c, cuts in zip(many, data.approxQuantile(many, shares, 0.1 / max_bins)):
            values, times = np.unique(cuts, return_counts=True)
            edges[c] = np.union1d(values, np.nextafter(values[times > 1], np.inf))
    return [[-np.inf, *map(float, edges[c]), np.inf] for c in columns]


@dataclass(frozen=True)
class BinnedRows:
    """Training rows in bins, equal ones once with their number; fits with other settings can share them."""

    binned: Bucketizer
    assembler: VectorAssembler
    groups: DataFrame
    n_groups: int
    n_rows: float


def bin_rows(train: DataFrame, features: list[str] = STATIC_FEATURES,
             max_bins: int = DEFAULT_PARAMS["max_bins"]) -> BinnedRows:
    """Put the feature values of ``train`` into bins and count equal rows together.

    ``groups`` is persisted; the caller unpersists it after the last fit.
    """
    values, bins = [f"_x_{c}" for c in features], [f"_bin_{c}" for c in features]
    data = model_inputs(train, features).select(*values, F.col("label").cast("double").alias("_label"))
    binned = Bucketizer(inputCols=values, outputCols=bins, splitsArray=bin_edges(data, values, max_bins))
    assembler = VectorAssembler(inputCols=bins, outputCol="_features")
    # Without the bucketizer's metadata: bins are ordered values, which trees would else take for categories.
    ordered = [F.col(b).alias(b, metadata={}) for b in bins]
    groups = (binned.transform(data).select(*ordered, "_label").groupBy(*bins, "_label")
              .agg(F.count("*").cast("double").alias("_weight")).persist())
    return BinnedRows(binned, assembler, groups, *groups.agg(F.count("*"), F.sum("_weight")).first())


def fit(train: DataFrame, params: dict | None = None, features: list[str] = STATIC_FEATURES,
        partitions: int | None = None, rows: BinnedRows | None = None) -> PipelineModel:
    """Fit the trees on ``train`` (feature columns plus ``label``).

    Every boosting round runs several jobs over all training partitions, so their
    number should match the cores at work: ``partitions``, by default the
    session's default parallelism, or fewer when few rows differ.  ``rows`` may hold
    what ``bin_rows`` made of ``train``.
    """
    p = dict(DEFAULT_PARAMS)
    for k, v in (params or {}).items():
        if k not in _KNOWN:
            raise ValueError(f"unsupported tree parameter: {k}")
        p[k] = v
    if rows is None:
        rows = bin_rows(train, features, int(p["max_bins"]))
        try:
            return fit(train, params, features, partitions, rows)
        finally:
            rows.groups.unpersist()
    leaf = int(p["min_samples_leaf"])
    # A leaf's size is its weight, the rows it stands for.  Too few rows for two leaves are never split.
    size = ({"minInstancesPerNode": 1, "minWeightFractionPerNode": max(0.0, leaf - 0.5) / rows.n_rows}
            if rows.n_groups and rows.n_rows >= 2 * leaf else {"minInstancesPerNode": leaf})
    gbt = GBTClassifier(featuresCol="_features", labelCol="_label", weightCol="_weight", maxDepth=int(p["max_depth"]),
                        stepSize=float(p["learning_rate"]), maxIter=int(p["max_iter"]), maxBins=int(p["max_bins"]),
                        seed=int(p["seed"]), checkpointInterval=10, **size)
    most = partitions or train.sparkSession.sparkContext.defaultParallelism
    trees = gbt.fit(rows.assembler.transform(rows.groups).select("_features", "_label", "_weight")
                    .repartition(min(most, 1 + rows.n_groups // GROUPS_PER_TASK)))
    return PipelineModel(stages=[rows.binned, rows.assembler, trees])


def score(model: PipelineModel, df: DataFrame, out_col: str = "p_gbdt",
          features: list[str] = STATIC_FEATURES) -> DataFrame:
    """Add the positive-class probability; input columns are kept, helpers dropped."""
    scored = model.transform(model_inputs(df, features))
    p = vector_to_array(F.col("probability"))[1]
    helper = [f"_{kind}_{c}" for c in features for kind in ("x", "bin")] + ["_features", "rawPrediction", "probability",
                                              "prediction"]
    return scored.withColumn(out_col, p).drop(*helper)
