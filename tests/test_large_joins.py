"""Rows spread over several days are joined without collecting them on the driver."""

from __future__ import annotations

from retentio.plans import models, prepare
from tests.conftest import folder


def planned(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_recoveries_are_not_broadcast(spark):
    plan = planned(prepare.recovery_feature(spark, folder("sf0.001")))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_idle_days_are_filled_in_after_the_join(spark):
    before, joined = planned(prepare.build_sequences(spark, folder("sf0.001"))).split("SortMergeJoin", 1)
    assert "transform(" in before and "transform(" not in joined


def test_examples_are_not_broadcast(spark):
    joins = [line for line in planned(models.examples(spark, folder("sf0.001"), recovery=True)).splitlines()
             if "BroadcastHashJoin" in line]
    assert not [line for line in joins if "feature_date" in line]


def test_subscriptions_get_their_dates_after_the_joins(spark):
    for rows in (models.examples, prepare.feature_table, prepare.build_sequences):
        assert "Generate " in planned(rows(spark, folder("sf0.001"))).split("SortMergeJoin", 1)[0]


def test_sequences_read_each_table_once(spark):
    assert planned(prepare.build_sequences(spark, folder("sf0.001"))).count("FileScan") == 3
