"""Plan shape: no Python evaluation, broadcast lookups, top-k without a full sort."""

from __future__ import annotations

import pytest

from tardy.plans import reports as Rp


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["risk_decisions_fixed_score", "delay_rate_by_risk", "join_coverage_audit"])
def test_no_python_and_lookups_broadcast(spark, sf001, name):
    df = getattr(Rp, name)(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_top_k_plans_as_take_ordered(spark, sf001):
    df = Rp.top_high_risk(spark, sf001)
    df.collect()
    assert "TakeOrderedAndProject" in _plan(df)


def _feed_read_schema(plan: str) -> str:
    line = next(x for x in plan.splitlines() if "shipment_feed" in x and "ReadSchema" in x)
    return line[line.index("ReadSchema"):]


def test_reports_read_only_the_feed_columns_they_need(spark, sf001):
    df = Rp.delay_rate_by_risk(spark, sf001)
    df.collect()
    schema = _feed_read_schema(_plan(df))
    for unused in ("source_file", "origin_state", "destination_state"):
        assert unused not in schema
    audit = Rp.late_arrival_audit(spark, sf001)
    audit.collect()
    schema = _feed_read_schema(_plan(audit))
    assert "carrier" not in schema and "source_file" not in schema and "ingested_at" in schema
