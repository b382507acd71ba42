"""Plan properties that matter at scale: pruning, pushdown, no Python in
the core jobs, and a single parse per record."""

from __future__ import annotations

import pytest
from eventide.plans import cdc, events, marts, metrics, quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    marts.fct_event_hourly, events.event_decode, events.contract_validate, events.event_encode,
    cdc.dim_customer_orders, cdc.cdc_change_counts, quality.test_not_null, metrics.topic_record_rate,
     events.late_events_hourly])
def test_core_jobs_stay_in_the_jvm(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, sf):
    plan = _plan(marts.fct_event_hourly(spark, sf))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in plan


def test_topic_filter_reaches_the_scan(spark, sf):
    plan = _plan(cdc.orders_current(spark, sf))
    assert "EqualTo(topic,cdc.mysql.inventory.orders)" in plan


def test_event_topics_reach_the_scan(spark, sf):
    plan = _plan(events.event_decode(spark, sf))
    assert "In(topic, [app.php.events.v1,app.python.events.v1])" in plan


def test_json_parsed_once(spark, sf):
    plan = _plan(events.event_filter(spark, sf))
    assert plan.count("from_json") == 1
