"""Models learn from all rows while they read equal ones once."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from retentio.operators import gbdt, lstm
from retentio.operators.features import STATIC_FEATURES
from retentio.plans import models

SMALL = {"max_iter": 2, "max_depth": 2}


def test_trees_read_equal_rows_once_and_count_them_all(spark, monkeypatch):
    given, fit = [], GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, data: given.append(data.toPandas()) or fit(self, data))
    # Made-up rows: two values, each with one label, and no third value to fill a leaf with.
    rows = spark.range(300).select((F.col("id") % 2).alias("x"), (F.col("id") % 2).alias("label"))
    scored = gbdt.score(gbdt.fit(rows, SMALL, ["x"]), rows.distinct(), "p", ["x"]).collect()
    assert sorted(given[0]["_weight"]) == [150, 150]
    assert all((r.p > 0.5) == (r.label == 1) for r in scored)


def test_a_leaf_holds_its_least_number_of_rows(spark):
    rows = spark.range(300).select((F.col("id") < 19).cast("int").alias("x"), (F.col("id") < 19).cast("int").alias("label"))
    alone = {n: gbdt.score(gbdt.fit(rows, {**SMALL, "min_samples_leaf": n}, ["x"]), rows, "p", ["x"]).select("p").distinct().count()
             for n in (19, 20)}
    assert alone == {19: 2, 20: 1}


def test_frequent_values_get_bins_of_their_own(spark):
    data = spark.range(4000).select(F.when(F.col("id") % 2 == 0, -1.0).otherwise(F.col("id") / 7).alias("v"))
    (edges,) = gbdt.bin_edges(data, ["v"], 64)
    assert len(edges) <= 66 and np.searchsorted(edges, -1.0, "right") != np.searchsorted(edges, 1 / 7, "right")


def test_lstm_reads_equal_sequences_once(spark, monkeypatch):
    given, gradient = [], lstm.gradient
    monkeypatch.setattr(lstm, "gradient", lambda data, *rest: given.append(data.count()) or gradient(data, *rest))
    rows = spark.range(60).select(F.array(F.array((F.col("id") % 3).cast("double"))).alias("seq"), F.when(F.col("id") % 3 == 0, 1).otherwise(0).alias("label"))
    start = lstm.init_weights(2, 1)
    _, loss = lstm.train(rows, start, epochs=1)
    assert given == [3] and abs(loss - gradient(rows, start)[1]) < 1e-12


def test_trees_split_bins_by_order(spark):
    rows = spark.range(300).select(F.col("id") % 6, (F.col("id") % 2).alias("label")).toDF("x", "label")
    assert " in {" not in gbdt.fit(rows, SMALL, ["x"]).stages[-1].toDebugString


def test_all_columns_are_counted_by_one_aggregate(spark, monkeypatch):
    data = spark.range(600).select((F.col("id") % 3).cast("double").alias("few"), (F.col("id") / 2).alias("many"))
    counts, count = [], F.approx_count_distinct
    monkeypatch.setattr(F, "approx_count_distinct", lambda *a: counts.append(a) or count(*a))
    few, many = gbdt.bin_edges(data, ["few", "many"], 16)
    assert len(counts) == 1 and few[1:-1] == [0.5, 1.5] and 12 <= len(many) <= 18


def test_trials_share_their_counted_rows(spark, monkeypatch):
    binned, bin_rows = [], gbdt.bin_rows
    monkeypatch.setattr(gbdt, "bin_rows", lambda *a: binned.append(1) or bin_rows(*a))
    monkeypatch.setitem(gbdt.DEFAULT_PARAMS, "max_iter", 1)
    static = [(F.col("id") % 4).alias(c) for c in STATIC_FEATURES]
    step = F.array(*[(F.col("id") % n).cast("double") for n in (2, 3, 5)])
    rows = spark.range(200).select(F.col("id").alias("sbsc_id"), F.lit("2026-08-05").cast("date").alias("feature_date"),
                                   (F.col("id") % 2).cast("int").alias("label"), F.array(step).alias("seq"), *static)
    found = models.try_settings(rows, rows, [(0, 2, 0.1, 2), (1, 3, 0.1, 4)], k=5, parallel=2)
    assert len(binned) == 1 and [r[0] for r in found] == [0, 1]
