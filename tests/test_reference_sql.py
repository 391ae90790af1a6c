"""Every job with reference SQL gives the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from citywx.plans import catalog
from citywx.plans.reference import reference_names, reference_sql

TABLES = ("incident_records", "weather_lines", "station_lines", "community_names", "form_posts",
          "report_messages", "report_requests")


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return _duck(sf001)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, sf001, duck, name):
    got = getattr(catalog, name)(spark, sf001)
    expected = duck.execute(reference_sql(name)).fetchall()
    assert len(got.columns) == len(duck.execute(reference_sql(name)).description)
    assert _rows(got.collect()) == _rows(expected)


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    con = _duck(odd_dir)
    got = getattr(catalog, name)(spark, odd_dir)
    assert _rows(got.collect()) == _rows(con.execute(reference_sql(name)).fetchall())
