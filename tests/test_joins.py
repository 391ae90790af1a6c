"""Dimension joins are planned by size: small sides are broadcast, large ones are not."""

from __future__ import annotations

import contextlib
import io

from citywx.operators import enrich


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_only_a_small_station_list_is_broadcast(spark, tmp_path):
    observations = spark.range(1000).selectExpr("cast(id as string) station", "1.0 mean_temperature")
    spark.range(40_000).selectExpr("cast(id as string) code", "concat('CHICAGO ', id) long_name").write.parquet(str(tmp_path / "s"))
    stations = spark.read.parquet(str(tmp_path / "s"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100m")
        assert "BroadcastHashJoin" in _plan(enrich.city_observation_pairs(observations, stations))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
        joined = enrich.city_observation_pairs(observations, stations)
        assert "SortMergeJoin" in _plan(joined) and joined.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
