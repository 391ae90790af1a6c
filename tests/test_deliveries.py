"""Deliveries merged into the incident master and its counts."""

from __future__ import annotations

import datetime

from citywx.operators.master import MASTER_COLUMNS, MASTER_VIEW, merge_into_master
from citywx.plans.deliveries import apply_delivery, count_changes, delivery_counts
from citywx.schemas import INCIDENT_SCHEMA
from citywx.sources import store
from rowcompare import rows_of

UTC = datetime.timezone.utc


def _rows(spark, rows):
    """Incidents given as (id, year, community code, day of the update in 2016)."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INCIDENT_SCHEMA) + ", updated_on timestamp"
    return spark.createDataFrame(
        [(i, datetime.date(year, 5, 1), 1, "THEFT", "", "Chicago", "IL", code, 41.0, -87.0,
          datetime.datetime(2016, 1, day, tzinfo=UTC)) for i, year, code, day in rows], schema).select(*MASTER_COLUMNS)


def _counts(spark, root, version):
    return {(r["community"], r["year"]): r["count"] for r in delivery_counts(spark, root, version).collect()}


def test_corrections_move_and_repeats_change_nothing(spark, tmp_path):
    root = str(tmp_path)
    names = spark.createDataFrame([("LOOP", 32), ("LOOP ", 32), ("UPTOWN", 3)], "community string, code int")
    first = _rows(spark, [(1, 2014, 32, 1), (2, 2014, 3, 1), (2, 2014, 3, 1), (3, 2015, 3, 5)])
    second = _rows(spark, [(1, 2015, 3, 9), (3, 2013, 32, 2), (4, 2015, 77, 9), (5, 2015, 32, 9)])
    one = apply_delivery(spark, root, first, names)
    assert _counts(spark, root, one) == {("LOOP", 2014): 1, ("LOOP ", 2014): 1, ("UPTOWN", 2014): 1, ("UPTOWN", 2015): 1}
    two = apply_delivery(spark, root, second, names)
    after = {("UPTOWN", 2014): 1, ("UPTOWN", 2015): 2, ("LOOP", 2015): 1, ("LOOP ", 2015): 1}
    assert _counts(spark, root, two) == after
    changes = count_changes(delivery_counts(spark, root, one), delivery_counts(spark, root, two)).collect()
    assert ("LOOP", 2014, 1, 0, -1) in {tuple(r) for r in changes} and len(changes) == 6
    for again in (second, first, first.limit(0)):
        assert _counts(spark, root, apply_delivery(spark, root, again, names)) == after


def test_upserts_and_deliveries_in_any_order_agree(spark, tmp_path):
    names = spark.createDataFrame([("LOOP", 32), ("UPTOWN", 3)], "community string, code int")
    parts = [_rows(spark, [(1, 2014, 32, 1), (2, 2014, 3, 1)]), _rows(spark, [(1, 2015, 3, 9)]), _rows(spark, [(3, 2015, 3, 2)])]
    masters = []
    for n, upserts in enumerate(((0,), (1,), (0, 1))):
        root = str(tmp_path / str(n))
        for i, part in enumerate(parts):
            version = merge_into_master(spark, root, part) if i in upserts else apply_delivery(spark, root, part, names)
        assert _counts(spark, root, version) == {("UPTOWN", 2014): 1, ("UPTOWN", 2015): 2}
        masters.append(rows_of(store.read_view(spark, root, MASTER_VIEW)))
    assert masters[0] == masters[1] == masters[2] and len(masters[0]) == 3
