"""Ranking quality of a risk score: exact and binned ROC AUC, overall and per group.

Exact AUC is the Mann-Whitney statistic: the chance that a random late shipment scores above
a random on-time one, ties counting one half. Rows are first reduced to one row per distinct
(group, score) with its late and on-time counts, then the on-time counts are accumulated in
score order with distributed running totals, so neither a large table nor a large group is
ever sorted in one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.operators.ranking import prefix_sums


def _score_counts(df: DataFrame, score: str, label: str, groups: list[str]) -> DataFrame:
    labelled = df.where(F.col(label).isNotNull())
    return labelled.groupBy(*groups, score).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_p"),
        F.count(F.when(F.col(label) == 0, 1)).alias("_n"),
    )


def grouped_roc_auc(df: DataFrame, score: str, label: str, groups: list[str]) -> DataFrame:
    """Per group: ``positives``, ``negatives`` and exact ``roc_auc`` (NULL if a class is empty)."""
    counts = _score_counts(df, score, label, groups)
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col(score).asc_nulls_first()]
    cum = prefix_sums(counts, order, {"_cn": F.col("_n")})
    # Running on-time count restarted at each group: subtract what earlier groups contributed.
    if groups:
        start = cum.groupBy(*groups).agg(F.min(F.col("_cn") - F.col("_n")).alias("_start"))
        cum = cum.join(start, groups, "left")
        cum = cum.withColumn("_cn", F.col("_cn") - F.col("_start"))
    agg = cum.groupBy(*groups).agg(
        F.sum("_p").alias("positives"),
        F.sum("_n").alias("negatives"),
        # Products of two counts outgrow 64 bits at a few billion rows.
        F.sum(F.col("_p").cast("decimal(18,0)") * (2 * F.col("_cn") - F.col("_n")).cast("decimal(19,0)")).alias("_num"),
    )
    return agg.select(
        *groups,
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_num").cast("double") / (2.0 * F.col("positives") * F.col("negatives")),
        ).alias("roc_auc"),
    )


def roc_auc(df: DataFrame, score: str = "delay_risk_score", label: str = "is_late") -> DataFrame:
    """One row: exact ``roc_auc``, ``positives`` and ``negatives`` over labelled rows."""
    return grouped_roc_auc(df, score, label, []).select("roc_auc", "positives", "negatives")


def binned_roc_auc(
    df: DataFrame, score: str = "delay_risk_score", label: str = "is_late", bins: int = 1000
) -> DataFrame:
    """One row: ROC AUC from Spark ML's evaluator with scores grouped into at most ``bins``.

    The evaluator sorts distinct scores across the cluster and brings at most ``bins`` curve
    points to the driver, which is what keeps it bounded on very large hold-out sets. It reads the
    scores several times, so they are kept meanwhile.
    """
    labelled = df.where(F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = labelled.agg(
            F.count(F.when(F.col("_label") == 1, 1)).alias("positives"),
            F.count(F.when(F.col("_label") == 0, 1)).alias("negatives"),
        ).first()
        auc = None
        if counts["positives"] > 0 and counts["negatives"] > 0:
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=bins
            )
            auc = float(evaluator.evaluate(labelled))
    finally:
        labelled.unpersist()
    return df.sparkSession.createDataFrame(
        [(auc, int(counts["positives"]), int(counts["negatives"]))],
        "roc_auc double, positives long, negatives long",
    )
