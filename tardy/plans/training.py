"""Training and scoring jobs: fit the baseline and the forest, record runs, score shipments.

The training job fits both models on the data as it is and saves the forest. Scoring jobs load the saved
forest, as a job on another cluster would. Reports on the models share what the session has fitted on the
same feed.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy import schemas
from tardy.operators import models as M
from tardy.operators.decisions import decide
from tardy.operators.evaluation import roc_auc
from tardy.plans.context import ShipmentData
from tardy.sources.store import LayerStore, lake_root


@dataclass
class TrainedModels:
    logistic: PipelineModel
    forest: PipelineModel
    train_rows: int
    test_rows: int
    logistic_auc: float | None
    forest_auc: float | None
    model_path: str
    finished_at: dt.datetime


_FITTED: dict[tuple, TrainedModels] = {}


def model_path(store: LayerStore) -> str:
    """Where the chosen (forest) model of a layer store is kept."""
    return f"{store.root}/models/delay_forest"


def holdout_auc(model: PipelineModel, test: DataFrame) -> float | None:
    scored = M.late_probability(model, test)
    return roc_auc(scored).first()["roc_auc"]


def fit_models(gold: DataFrame, path: str) -> TrainedModels:
    """Fit both models on the training split of ``gold``, evaluate them, save the forest.

    The forest is saved whatever its score: it is the chosen model by design.
    """
    rows = M.persisted(M.training_rows(gold))
    try:
        counts = {
            (r["split"], r["is_late"]): r["n"]
            for r in rows.groupBy("split", "is_late").agg(F.count(F.lit(1)).alias("n")).collect()
        }
        M.check_two_classes({k: counts.get(("train", k), 0) for k in (0, 1)})
        train = rows.where(F.col("split") == "train")
        test = rows.where(F.col("split") == "test")
        logistic = M.fit(M.logistic_pipeline(), train)
        forest = M.fit_forest(train)
        forest.write().overwrite().save(path)
        return TrainedModels(
            logistic=logistic,
            forest=forest,
            train_rows=counts.get(("train", 0), 0) + counts.get(("train", 1), 0),
            test_rows=counts.get(("test", 0), 0) + counts.get(("test", 1), 0),
            logistic_auc=holdout_auc(logistic, test),
            forest_auc=holdout_auc(forest, test),
            model_path=path,
            finished_at=dt.datetime.now(dt.timezone.utc),
        )
    finally:
        rows.unpersist()


def _state(spark: SparkSession, data_dir: str) -> tuple:
    """Tells whether the tables of a data folder are still those that a session's models were fitted on: their files,
    with the size and the time of the last change of each."""
    inputs = ShipmentData(spark, data_dir).inputs
    tables = [inputs.feed, *map(inputs.lookup, ("city_master", "weather_risk", "traffic_risk", "carrier_reliability"))]
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = []
    for name in sorted(name for table in tables for name in table.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        files.append((name, status.getLen(), status.getModificationTime()))
    return spark.conf.get("spark.app.id"), os.path.abspath(data_dir), tuple(files)


def train(spark: SparkSession, data_dir: str, gold: DataFrame | None = None, store: LayerStore | None = None) -> TrainedModels:
    """Fits both models on the gold data as it is now, and saves the forest."""
    store = store or LayerStore(spark, lake_root(spark, data_dir))
    models = fit_models(gold if gold is not None else ShipmentData(spark, data_dir).gold, model_path(store))
    _FITTED[_state(spark, data_dir)] = models
    return models


def trained(spark: SparkSession, data_dir: str) -> TrainedModels:
    """The models for a report: those the session has fitted on the same feed, else newly fitted ones."""
    return _FITTED.get(_state(spark, data_dir)) or train(spark, data_dir)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a complete model lies at ``path``. A pipeline's stages are written after its metadata."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    last = hadoop.Path(f"{path}/stages/1_*/data/_SUCCESS")
    return bool(last.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(last))


def saved_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The forest that the training job saved; trains only if none is stored yet."""
    path = model_path(LayerStore(spark, lake_root(spark, data_dir)))
    if not is_stored(spark, path):
        train(spark, data_dir)
    return PipelineModel.load(path)


def run_records(spark: SparkSession, models: TrainedModels) -> DataFrame:
    """One run record per model: name, metric, settings and stored model location."""
    s = M.FOREST_SETTINGS
    rows = [
        ("logistic_regression", "ROC_AUC", models.logistic_auc, None, None, None, None, models.finished_at),
        ("random_forest", "ROC_AUC", models.forest_auc, s["num_trees"], s["max_depth"],
         s["feature_subset_strategy"], models.model_path, models.finished_at),
    ]
    return spark.createDataFrame(rows, schemas.RUNS_SCHEMA)


def new_run_id() -> str:
    return "run-" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def append_runs(store: LayerStore, runs: DataFrame, run_id: str) -> None:
    """Add one execution's run records to the append-only runs table.

    Each execution's records go to their own ``run_id=<id>`` partition, written with overwrite:
    earlier executions are never touched, and a step retried after a failure replaces its own
    records instead of adding them twice.
    """
    runs.coalesce(1).write.mode("overwrite").parquet(f"{store.path('gold', 'experiment_runs')}/run_id={run_id}")


def read_runs(store: LayerStore) -> DataFrame:
    """The runs table: every execution's records, with the columns of a run record."""
    return store.read("gold", "experiment_runs").select(*schemas.RUNS_SCHEMA.names)


# Jobs -------------------------------------------------------------------------------------


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.assemble_features(ShipmentData(spark, data_dir).gold)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    assembled = M.assemble_features(ShipmentData(spark, data_dir).gold)
    return M.holdout_split(assembled.where(F.col("is_late").isNotNull())).select("shipment_id", "split")


def train_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models, append their run records, save the forest; one row per model."""
    store = LayerStore(spark, lake_root(spark, data_dir))
    models = train(spark, data_dir, store=store)
    append_runs(store, run_records(spark, models), new_run_id())
    s = M.FOREST_SETTINGS
    rows = [
        ("logistic_regression", models.logistic_auc, models.train_rows, models.test_rows, None, None, None),
        ("random_forest", models.forest_auc, models.train_rows, models.test_rows,
         s["num_trees"], s["max_depth"], s["feature_subset_strategy"]),
    ]
    return spark.createDataFrame(
        rows,
        "model string, roc_auc double, train_rows long, test_rows long, num_trees int, "
        "max_depth int, feature_subset_strategy string",
    )


def fit_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the baseline on the original feature scale, with its hold-out AUC."""
    models = trained(spark, data_dir)
    lr = models.logistic.stages[-1]
    terms = list(zip(schemas.FEATURES, lr.coefficients.toArray().tolist())) + [("intercept", float(lr.intercept))]
    return spark.createDataFrame(
        [(t, float(c), models.logistic_auc) for t, c in terms],
        "term string, coefficient double, holdout_auc double",
    )


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = ShipmentData(spark, data_dir).gold
    rows = M.holdout_split(M.complete_features(gold.where(F.col("is_late").isNotNull())))
    return rows.where(F.col("split") == "test")


def fit_delay_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out shipments scored by the forest."""
    models = trained(spark, data_dir)
    scored = M.late_probability(models.forest, _test_rows(spark, data_dir))
    return scored.select("shipment_id", "delay_risk_score", "is_late")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's features by importance; ties to the earlier feature in the model order."""
    rf = trained(spark, data_dir).forest.stages[-1]
    weights = rf.featureImportances.toArray().tolist()
    ordered = sorted(range(len(weights)), key=lambda i: (-weights[i], i))
    rank = {i: r + 1 for r, i in enumerate(ordered)}
    return spark.createDataFrame(
        [(schemas.FEATURES[i], float(weights[i]), rank[i]) for i in range(len(weights))],
        "feature string, importance double, rank int",
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    models = trained(spark, data_dir)
    return spark.createDataFrame(
        [
            ("logistic_regression", models.logistic_auc, models.test_rows),
            ("random_forest", models.forest_auc, models.test_rows),
        ],
        "model string, roc_auc double, test_rows long",
    )


def record_experiment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs table after one training execution, starting from an empty table."""
    run_id = new_run_id()
    # A new folder per call: the runs table starts empty, as in a fresh workspace.
    store = LayerStore(spark, f"{lake_root(spark, data_dir, 'runs-log')}/{run_id}", register=False)
    models = train(spark, data_dir)  # a record stands for a training, so no earlier fit is reused
    append_runs(store, run_records(spark, models), run_id)
    return read_runs(store)


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every assembled row from the fitted forest and from its saved-and-reloaded copy."""
    models = trained(spark, data_dir)
    reloaded = PipelineModel.load(models.model_path)
    gold = M.complete_features(ShipmentData(spark, data_dir).gold)
    before = M.late_probability(models.forest, gold, "score_before")
    both = M.late_probability(reloaded, before, "score_after")
    return both.select("shipment_id", "score_before", "score_after")


def score_gold(model: PipelineModel, gold: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decisions for every gold row with complete features, from a fitted model."""
    scored = M.late_probability(model, M.complete_features(gold))
    return decide(scored, keep)


def score_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all gold shipments with the saved forest and write the decisions table."""
    store = LayerStore(spark, lake_root(spark, data_dir))
    decisions = score_gold(saved_forest(spark, data_dir), ShipmentData(spark, data_dir).gold)
    store.replace(decisions, "gold", "delivery_risk_decisions")
    return store.read("gold", "delivery_risk_decisions")


def score_open_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-transit shipments scored with the saved forest, with band and action."""
    gold = ShipmentData(spark, data_dir).gold_with("expected_delivery_date", "delivery_status")
    gold = gold.where(F.col("delivery_status") == "In Transit")
    decisions = score_gold(saved_forest(spark, data_dir), gold, keep=["expected_delivery_date"])
    return decisions.select(
        "shipment_id", "expected_delivery_date", "delay_risk_score", "risk_category", "recommended_action"
    )
