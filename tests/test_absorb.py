"""Reports moved from the stream's increments into the batch data."""

from __future__ import annotations

import datetime
import shutil

import pytest

from rowcompare import rows_of
from citywx.plans import absorb, refresh
from citywx.sources import store
from citywx.streaming import report_stream

UTC = datetime.timezone.utc
CUTOFF = "2016-07-01 00:00:00"


def _messages(spark, first, rows):
    """Messages given as (month received, stated year, type, community)."""
    return spark.createDataFrame(
        [(0, first + i, f"3,4,{year},5,{kind},{community},50.5,1,0,0,0,0,2,0", datetime.datetime(2016, month, 1, tzinfo=UTC))
         for i, (month, year, kind, community) in enumerate(rows)], "partition int, offset long, value string, timestamp timestamp")


@pytest.fixture(scope="module")
def started(spark, sf0001, tmp_path_factory):
    """A root with views and two micro-batches of reports."""
    root = str(tmp_path_factory.mktemp("started"))
    refresh.refresh_all_views(spark, sf0001, root)
    writer = report_stream.IncrementWriter(root)
    writer(_messages(spark, 0, [(6, 2003, "THEFT", "LOOP"), (7, 2003, "THEFT", "LOOP"), (5, 2016, "ROBBERY", "NORTH POINT GATE")]), 0)
    writer(_messages(spark, 3, [(6, 2003, "ARSON", "LOOP"), (8, 2015, "THEFT", "LOOP")]), 1)
    return root


@pytest.fixture
def served(started, tmp_path):
    """A copy of that root for one test."""
    return shutil.copytree(started, str(tmp_path / "root"))


def _seen(spark, root):
    """What readers see."""
    views = refresh.views_with_increments(spark, root)
    return rows_of(views["community_year"]), rows_of(views["type_weather"])


def _pending(spark, root, name="community_year"):
    return {r[0]: r for r in absorb.pending_increments(spark, root, name).collect()}


def test_totals_stay_while_reports_move(spark, sf0001, served):
    before, batch = _seen(spark, served), refresh.current_views(spark, served)
    refresh.absorb_reports(spark, served, CUTOFF)
    assert _seen(spark, served) == before
    assert {(r["community"], r["year"]): r["crime_count"] for r in absorb.pending_increments(spark, served, "community_year").collect()} == {
        ("LOOP", 2003): 1, ("LOOP", 2015): 1}
    assert _pending(spark, served, "type_weather")["THEFT"]["fog"] == 2
    after = refresh.current_views(spark, served)
    total = lambda view: view.agg({"crime_count": "sum"}).first()[0]
    assert total(after["community_year"]) == total(batch["community_year"]) + 3
    temperatures = lambda views: {r["primary_type"]: r["mean_temp"] for r in views["type_weather"].collect()}
    assert temperatures(after) == {"ARSON": None} | temperatures(batch)

    versions = {name: store.versions(spark, served, name) for name in refresh.VIEW_KEYS}
    refresh.absorb_reports(spark, served, CUTOFF)  # nothing is left to move
    assert {name: store.versions(spark, served, name) for name in refresh.VIEW_KEYS} == versions

    refresh.refresh_all_views(spark, sf0001, served)
    assert _seen(spark, served) == before
    refresh.absorb_reports(spark, served, "2017-01-01 00:00:00")
    assert _seen(spark, served) == before and not _pending(spark, served)


@pytest.mark.parametrize("finished_writes", range(6))
def test_a_failed_run_is_repeated(spark, served, monkeypatch, finished_writes):
    """Whichever write fails, readers see the same totals, then and after the next run."""
    before, left = _seen(spark, served), [finished_writes]

    def failing(write):
        def run(*args, **kwargs):
            if not left[0]:
                raise OSError("made up for the test")
            left[0] -= 1
            return write(*args, **kwargs)
        return run

    with monkeypatch.context() as patched:
        patched.setattr(store, "write_version", failing(store.write_version))
        patched.setattr(store, "announce_version", failing(store.announce_version))
        with pytest.raises(OSError, match="made up"):
            refresh.absorb_reports(spark, served, CUTOFF)
    assert _seen(spark, served) == before
    refresh.absorb_reports(spark, served, CUTOFF)
    assert _seen(spark, served) == before and set(_pending(spark, served)) == {"LOOP"}


def test_after_a_reset_absorbed_reports_stay(spark, served):
    refresh.absorb_reports(spark, served, CUTOFF)
    absorbed = rows_of(refresh.current_views(spark, served)["community_year"])
    report_stream.reset_increments(spark, served)
    assert _seen(spark, served)[0] == absorbed and not _pending(spark, served)
    report_stream.IncrementWriter(served)(_messages(spark, 9, [(9, 2001, "THEFT", "LOOP")]), 2)
    report_stream.compact_increments(spark, served)
    assert len(_pending(spark, served)) == 1
