"""Physical plans: dimensions broadcast, filters and pruning reach the scans,
and no Python runs in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from citywx.plans import catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_community_join_is_broadcast_and_filter_reaches_the_dimension(spark, sf001):
    plan = plan_of(catalog.community_report(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "EqualTo(community,NORTH POINT GATE)" in plan
    # The incident scan reads only the columns the report needs.
    incident_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "occurred_at" in line]
    assert incident_scan and all("description" not in line for line in incident_scan)


def test_incident_weather_plan(spark, sf001):
    from citywx.plans.inputs import CityData
    plan = plan_of(CityData(spark, sf001).incident_weather())
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_file_year_read_prunes_partitions(spark, sf001):
    plan = plan_of(catalog.observations_of_file_year(spark, sf001, 2010))
    assert "PartitionFilters: [isnotnull(outcome" in plan or "PartitionFilters" in plan
    assert "(file_year" in plan.split("PartitionFilters")[1].splitlines()[0]


def test_point_lookup_pushes_the_key(spark, sf001):
    plan = plan_of(catalog.view_point_lookup(spark, sf001))
    assert "EqualTo(community,NORTH POINT GATE)" in plan and "EqualTo(year,2010)" in plan


@pytest.mark.parametrize("name", [
    "community_report", "type_weather_report", "publish_community_year", "current_type_weather",
    "validate_form_posts", "decode_report_messages", "repeated_incident_records", "top_blocks_by_incidents",
    "weather_condition_incident_rates", "approx_distinct_blocks_per_type",
])
def test_no_python_in_the_plan(spark, sf001, name):
    plan = plan_of(getattr(catalog, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_archive_import_decodes_in_tasks(spark, sf001):
    plan = plan_of(catalog.import_incident_archive(spark, sf001))
    assert "MapInPandas" in plan
