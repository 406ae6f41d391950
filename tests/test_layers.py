"""Layer jobs write tables equal to the reference SQL; rerunning, resuming and guarding work."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tardy.sources.store import LayerStore, SchemaMismatchError


def test_quarantine_and_valid_records_cover_all_distinct_records(spark, odd):
    from tardy.plans.context import ShipmentData

    data = ShipmentData(spark, odd)
    distinct = data.inputs.feed.select("record_id").distinct().count()
    valid = data.checked.where(F.col("reason").isNull()).select("record_id").distinct().count()
    assert data.quarantine.count() + valid == distinct


def test_keep_schema_overwrite_rejects_extra_column_and_keeps_rows(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "lake"), register=False)
    base = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    store.overwrite_keep_schema(base, "bronze", "t")
    with pytest.raises(SchemaMismatchError):
        store.overwrite_keep_schema(base.withColumn("extra", F.lit("x")), "bronze", "t")
    assert store.read("bronze", "t").count() == 2 and len(store.read("bronze", "t").columns) == 2
    store.replace(base.withColumn("extra", F.lit("x")), "bronze", "t")
    assert len(store.read("bronze", "t").columns) == 3
