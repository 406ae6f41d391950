"""Work that large tables must not repeat: sorts before a shuffle, second reads of an input, statistics of a forest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tardy import schemas
from tardy.operators import bronze as B
from tardy.operators import models as M
from tardy.operators.evaluation import binned_roc_auc
from tardy.plans.context import ShipmentData
from tardy.plans.history import fingerprints, shipment_versions


@pytest.fixture
def counted(spark):
    """A column expression that passes a number on, and the count of rows for which it was computed."""
    seen = spark.sparkContext.accumulator(0)

    def passed(x):
        seen.add(1)
        return x

    return F.udf(passed, "long").asNondeterministic(), seen


@pytest.mark.parametrize("job", [B.current_from_checked, shipment_versions])
def test_records_are_sorted_only_after_their_one_shuffle(spark, job):
    checked = spark.createDataFrame([], f"{schemas.CURRENT_SCHEMA}, reason string")
    plan = job(checked.union(spark.createDataFrame(checked.rdd, checked.schema)))._jdf.queryExecution().executedPlan().toString()
    before = plan.partition("Exchange hashpartitioning(shipment_id")[2]
    assert before and "Sort" not in before and "Exchange" not in before


def test_binned_auc_computes_scores_once(spark, counted):
    passed, seen = counted
    rows = spark.range(100).select((passed("id") / 100).alias("delay_risk_score"), (F.col("id") % 3 == 0).cast("int").alias("is_late"))
    assert binned_roc_auc(rows).first().positives == 34
    assert seen.value == 100


def test_forest_shuffles_few_statistics_and_keeps_no_tree_positions(spark):
    assert not M.forest_pipeline().getStages()[-1].getCacheNodeIds()
    columns = ", ".join(f"{c} double" for c in schemas.FEATURES)
    gold = spark.createDataFrame([(f"S{i}", *[float(i)] * 8, i % 2) for i in range(400)], f"shipment_id string, {columns}, is_late int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        assert M.training_rows(gold).rdd.getNumPartitions() <= 3 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_gold_rows_shuffle_only_the_columns_they_are_made_of(spark, sf001):
    plan = ShipmentData(spark, sf001).gold._jdf.queryExecution().optimizedPlan().toString()
    shuffled = plan.partition("RepartitionByExpression")[2].splitlines()[1]
    assert "carrier" in shuffled and "shipping_mode" not in shuffled and "origin_state" not in shuffled


def test_fingerprints_tell_rows_that_differ_in_the_place_of_a_null(spark):
    rows = spark.createDataFrame([("S", 1, None), ("S", None, 1), ("S", 1, None)], "shipment_id string, a int, b int")
    assert fingerprints(rows).distinct().count() == 2
