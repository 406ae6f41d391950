"""A feed that grows between runs, tables that survive failed writes, and very large counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tardy.operators import evaluation
from tardy.sources.store import LayerStore

LOOKUPS = ["city_master", "weather_risk", "traffic_risk", "carrier_reliability"]


@pytest.fixture
def growing(spark, sf001, tmp_path):
    """A folder whose feed is a table of part files, and a function that lands the second half."""
    feed = spark.read.parquet(os.path.join(sf001, "shipment_feed.parquet"))
    half = F.pmod(F.xxhash64("shipment_id"), F.lit(2))
    for name in LOOKUPS:
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    path = str(tmp_path / "shipment_feed.parquet")
    feed.where(half == 0).repartition(3).write.parquet(path)
    return str(tmp_path), lambda: feed.where(half == 1).write.mode("append").parquet(path)


def test_failed_overwrite_keeps_rows_and_schema(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "lake"), register=False)
    store.replace(spark.range(5), "bronze", "t")
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("string").alias("x"))
    with pytest.raises(Exception, match="stop"):
        store.replace(broken, "bronze", "t")
    assert store.read("bronze", "t").count() == 5 and store.schema("bronze", "t").names == ["id"]
    store.replace(store.read("bronze", "t").where("id > 1"), "bronze", "t")
    assert store.read("bronze", "t").count() == 3


def test_auc_of_a_hundred_billion_rows(spark, monkeypatch):
    # Made-up counts: half of the late shipments score 0.9, all others 0.1.
    n = 50_000_000_000
    counts = spark.createDataFrame([(0.1, n // 2, n), (0.9, n // 2, 0)], "s double, _p long, _n long")
    monkeypatch.setattr(evaluation, "_score_counts", lambda *_: counts)
    row = evaluation.grouped_roc_auc(counts, "s", "y", []).first()
    assert (row.positives, row.negatives) == (n, n) and row.roc_auc == pytest.approx(0.75)
