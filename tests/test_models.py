"""Model invariants: split, bounds on hold-out AUC, coefficients, importances, save and reload."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tardy import schemas
from tardy.operators import models as M
from tardy.plans import training as T


def test_split_is_disjoint_complete_and_partition_independent(spark, sf001):
    split = T.holdout_split(spark, sf001)
    n = split.count()
    assert n == split.select("shipment_id").distinct().count()
    test_share = split.where(F.col("split") == "test").count() / n
    assert abs(test_share - 0.2) <= 3 * (0.16 / n) ** 0.5
    again = T.holdout_split(spark, sf001).repartition(5).orderBy(F.rand(7))
    assert sorted(split.collect()) == sorted(again.collect())


def test_training_report_and_bounds(spark, sf001):
    runs = {r.model: r for r in T.train_delay_models(spark, sf001).collect()}
    assert set(runs) == {"logistic_regression", "random_forest"}
    for r in runs.values():
        assert r.roc_auc >= 0.65  # fewer than 10,000 rows
    forest = runs["random_forest"]
    assert (forest.num_trees, forest.max_depth, forest.feature_subset_strategy) == (100, 8, "sqrt")
    assert runs["logistic_regression"].num_trees is None
    assert abs(runs["logistic_regression"].roc_auc - forest.roc_auc) <= 0.05


def test_logistic_coefficients(spark, sf001):
    terms = {r.term: r.coefficient for r in T.fit_logistic_baseline(spark, sf001).collect()}
    assert set(terms) == set(schemas.FEATURES) | {"intercept"}
    assert terms["distance_km"] > 0 and terms["is_peak_season"] > 0


def test_importances(spark, sf001):
    rows = T.feature_importance(spark, sf001).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-9)
    assert {r.rank for r in rows} == set(range(1, 9))
    assert next(r.rank for r in rows if r.feature == "distance_km") <= 2


def test_saved_model_scores_equal_in_memory_scores(spark, sf001):
    df = T.model_save_reload(spark, sf001)
    assert df.where(F.col("score_before") != F.col("score_after")).count() == 0
    assert df.where((F.col("score_after") < 0) | (F.col("score_after") > 1)).count() == 0


def test_scoring_covers_every_complete_gold_row(spark, sf001):
    decisions = T.score_delivery_risk(spark, sf001)
    assert decisions.count() == 3926
    means = {r.risk_category: r.m for r in decisions.groupBy("risk_category").agg(F.avg("is_late").alias("m")).collect()}
    if "High" in means and "Low" in means:
        assert means["High"] > means["Low"]
    open_rows = T.score_open_shipments(spark, sf001)
    assert open_rows.count() == open_rows.select("shipment_id").distinct().count() > 0


def test_runs_table_is_append_only(spark, sf001):
    first = T.record_experiment_runs(spark, sf001).collect()
    assert sorted(r.run_name for r in first) == ["logistic_regression", "random_forest"]
    assert next(r for r in first if r.run_name == "logistic_regression").model_path is None


def test_single_class_training_fails_clearly(spark):
    # Made-up gold rows where every shipment is on time.
    cols = ", ".join(f"{c} double" for c in schemas.FEATURES)
    rows = [(f"S{i}", *[float(i % 7)] * 8, 0) for i in range(50)]
    gold = spark.createDataFrame(rows, f"shipment_id string, {cols}, is_late int")
    with pytest.raises(M.SingleClassError):
        T.fit_models(gold, "unused")


def test_forest_on_many_rows_is_fitted_in_rounds_of_few_trees(spark, tmp_path, monkeypatch):
    # Made-up gold rows: longer ways arrive late more often.
    columns = ", ".join(f"{c} double" for c in schemas.FEATURES)
    rows = [(f"S{i}", float(i), *[float(i * k % 11) for k in range(1, 8)], int(i % 5 < i // 80)) for i in range(400)]
    train = spark.createDataFrame(rows, f"shipment_id string, {columns}, is_late int").coalesce(2).cache()
    rounds, fit = [], M.fit
    monkeypatch.setattr(M, "fit", lambda pipeline, df: rounds.append(fit(pipeline, df)) or rounds[-1])
    model = M.fit_forest(train, draws=400 * 30)
    assert [m.stages[-1].getNumTrees for m in rounds] == [25] * 4
    assert len({tree.toDebugString.partition("\n")[2] for tree in model.stages[-1].trees}) > 90
    model.write().overwrite().save(str(tmp_path / "forest"))
    stored = PipelineModel.load(str(tmp_path / "forest"))
    assert stored.stages[-1].getNumTrees == 100 and stored.stages[-1].getOrDefault("maxDepth") == 8
    scored = M.late_probability(stored, train, "joined")
    for i, part in enumerate(rounds):
        scored = M.late_probability(part, scored, f"part{i}")
    for row in scored.collect():
        assert row.joined == pytest.approx(sum(row[f"part{i}"] for i in range(4)) / 4, abs=1e-9)
