"""The incident master keeps the newest version of each id across merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rowcompare import rows_of
from citywx.operators import master
from citywx.sources import store

COLUMNS = ("id bigint, date date, hour int, primary_type string, description string, city string, "
           "state string, community_code int, latitude double, longitude double, updated_on timestamp")


def _row(id_, ptype, updated):
    """An incident row made up for the test."""
    return (id_, dt.date(2015, 3, 8), 2, ptype, "X", "Chicago", "IL", 25, 41.9, -87.6, updated)


def test_upsert_is_idempotent_and_ignores_older_versions(spark, tmp_path):
    root = str(tmp_path)
    old = dt.datetime(2016, 1, 1, 12, 0)
    new = dt.datetime(2017, 1, 1, 12, 0)
    first = spark.createDataFrame([_row(1, "THEFT", old), _row(1, "THEFT", old), _row(2, "BATTERY", old)], COLUMNS)
    newer = spark.createDataFrame([_row(1, "ROBBERY", new), _row(3, "ASSAULT", new)], COLUMNS)

    master.merge_into_master(spark, root, first)
    after_first = rows_of(store.read_view(spark, root, master.MASTER_VIEW))
    assert [r[0] for r in after_first] == [1, 2]
    master.merge_into_master(spark, root, first)
    assert rows_of(store.read_view(spark, root, master.MASTER_VIEW)) == after_first

    master.merge_into_master(spark, root, newer)
    after_newer = rows_of(store.read_view(spark, root, master.MASTER_VIEW))
    assert {r[0]: r[3] for r in after_newer} == {1: "ROBBERY", 2: "BATTERY", 3: "ASSAULT"}
    master.merge_into_master(spark, root, first)
    assert rows_of(store.read_view(spark, root, master.MASTER_VIEW)) == after_newer


def test_history_keeps_the_versions_of_reissued_ids(spark):
    old, new = dt.datetime(2016, 1, 1, 12, 0), dt.datetime(2017, 1, 1, 12, 0)
    rows = [_row(1, "THEFT", old), _row(1, "THEFT", old), _row(1, "ROBBERY", new), _row(2, "BATTERY", old), _row(2, "BATTERY", old)]
    history = master.version_history(master.distinct_versions(spark.createDataFrame(rows, COLUMNS)))
    assert sorted((r["id"], r["primary_type"], r["versions"]) for r in history.collect()) == [(1, "ROBBERY", 2), (1, "THEFT", 2)]


def test_a_lookup_reads_nothing_for_an_absent_id(spark, tmp_path):
    root = str(tmp_path)
    row = [F.lit(v).cast(t).alias(n) for n, t, v in zip(
        [c.split()[0] for c in COLUMNS.split(", ")], [c.split()[1] for c in COLUMNS.split(", ")],
        _row(0, "THEFT", dt.datetime(2016, 1, 1)), strict=True)][1:]
    # Even ids only, so an odd one lies inside the range of every file.
    master.merge_into_master(spark, root, spark.range(0, 400_000, 2).select("id", *row))

    def rows_read(id_: int) -> tuple[int, int]:
        found = store.lookup(store.read_view(spark, root, master.MASTER_VIEW), id=id_)
        n = len(found.collect())
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n, scan.metrics().apply("numOutputRows").value()

    assert rows_read(200_000)[0] == 1
    assert rows_read(200_001) == (0, 0)
