"""Deliveries with too many rejected rows change nothing that readers see."""

from __future__ import annotations

import pytest

from citywx.operators import master
from citywx.plans import deliveries, guard
from citywx.sources import store

FIELDS = "id string, occurred_at string, primary_type string, description string, community_area string, latitude string, longitude string, updated_on string"


def _delivery(spark, ids, spoiled=0, updated="01/01/2016 01:00:00 AM", area="8"):
    """Made-up incidents, the last ``spoiled`` of them without a position."""
    rows = [(str(i), "03/08/2015 02:00:00 PM", "THEFT", "X", area, None if k >= len(ids) - spoiled else "41.9", "-87.6", updated)
            for k, i in enumerate(ids)]
    return spark.createDataFrame(rows, FIELDS)


def _seen(spark, root):
    version = store.latest_version(spark, root, master.MASTER_VIEW)
    counts = {tuple(r) for r in deliveries.delivery_counts(spark, root, version).collect()}
    return counts, {r["id"] for r in store.read_view_version(spark, root, master.MASTER_VIEW, version).collect()}


def test_a_spoiled_delivery_is_held_back(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    areas = spark.createDataFrame([("LOOP", 8), ("LAKE", 9)], "community string, code int")
    held = guard.publish_if_sound(spark, root, _delivery(spark, range(10), spoiled=2), areas, limit=10)
    assert held == (10, 2, False, None)
    first = guard.publish_if_sound(spark, root, _delivery(spark, range(10), spoiled=1), areas, limit=10)  # exactly the limit
    assert first[:3] == (10, 1, True)
    before = _seen(spark, root)
    assert before == ({("LOOP", 2015, 9)}, set(range(9)))

    spoiled = guard.publish_if_sound(spark, root, _delivery(spark, range(5, 15), spoiled=9), areas, limit=10)
    assert spoiled == (10, 9, False, first.version) and _seen(spark, root) == before
    rejects = spark.read.parquet(f"{root}/checked").filter("outcome = 'rejected'").groupBy("reason").count().collect()
    assert [tuple(r) for r in rejects] == [("incomplete", 12)]

    correction = _delivery(spark, [0, 1, 20], updated="01/01/2017 01:00:00 AM", area="9")
    with monkeypatch.context() as patched:
        def fail(*_):
            raise OSError("made up for the test")
        patched.setattr(store, "announce_version", fail)
        with pytest.raises(OSError, match="made up"):
            guard.publish_if_sound(spark, root, correction, areas)
    assert _seen(spark, root) == before
    assert guard.publish_if_sound(spark, root, correction, areas).published
    assert _seen(spark, root) == ({("LOOP", 2015, 7), ("LAKE", 2015, 3)}, {*range(9), 20})


def test_a_delivery_without_rows_changes_nothing(spark, tmp_path):
    areas = spark.createDataFrame([("LOOP", 8)], "community string, code int")
    verdict = guard.publish_if_sound(spark, str(tmp_path), spark.createDataFrame([], FIELDS), areas)
    assert verdict[:3] == (0, 0, True) and _seen(spark, str(tmp_path)) == (set(), set())
