"""Model inputs of any year, exact score bins and checked messages."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from retentio.operators.metrics import binned_roc_auc
from retentio.operators.sequences import build_sequences
from retentio.sources.tables import Tables
from tests.conftest import folder, spark


def test_sequences_see_activity_of_any_year(spark):
    t = Tables(spark, folder("sf0.001"))
    day = dt.date(2027, 2, 3)
    one = t.payments.where("trim(lower(status)) = 'success'").limit(1)
    paid = one.withColumn("paid_at", F.lit(dt.datetime(2027, 2, 1, 9)))
    who = one.first()
    state = spark.createDataFrame([(1, who.user_id, who.prod_id, dt.date(2026, 1, 1))],
                                  "sbsc_id long, user_id string, prod_id string, start_dt date")
    labels = spark.createDataFrame([(1, day, 0)], "sbsc_id long, feature_date date, label int")
    seq = build_sequences(labels, state, paid, t.web_logs.limit(0), [day]).first().seq
    assert [i for i, step in enumerate(seq) if any(step)] == [11]


def test_score_bins_start_at_whole_thousandths(spark):
    rows = spark.createDataFrame([("v", "0.0430", 1), ("v", "0.0429", 0)], "v string, score string, label int")
    scored = rows.withColumn("score", F.col("score").cast("decimal(5,4)"))
    assert binned_roc_auc(scored, ["v"]).first().roc_auc == 1.0
