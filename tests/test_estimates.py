"""Queries without a fixed answer checked against exact or brute-force versions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from citywx.operators import approx, models, trends
from citywx.plans import catalog
from citywx.plans.inputs import CityData


def test_distinct_blocks_within_five_percent(spark, sf001):
    d = CityData(spark, sf001)
    inc = d.incidents(extra=("block",))
    est = {r["primary_type"]: r for r in approx.approx_distinct_blocks_per_type(inc).collect()}
    exact = inc.groupBy("primary_type").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("block").alias("d"))
    for r in exact.collect():
        e = est[r["primary_type"]]
        assert e["incidents"] == r["n"]
        assert abs(e["distinct_blocks"] - r["d"]) <= 0.05 * r["d"]
        assert (e["distinct_blocks"] >= 1) == (r["d"] > 0)


def test_quartiles_within_one_percent_of_rank(spark, sf001):
    rows = CityData(spark, sf001).incident_weather()
    got = {r["primary_type"]: r for r in approx.approx_temperature_quartiles(rows).collect()}
    values = {}
    for r in rows.select("primary_type", "mean_temperature").collect():
        values.setdefault(r[0], []).append(r[1])
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[t]["incidents"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            positions = [i + 1 for i, v in enumerate(vals) if v == got[t][col]]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def _series(spark, sf001):
    d = CityData(spark, sf001)
    return trends.daily_incident_weather(d.incidents(), d.daily_weather)


def test_least_squares_matches_numpy(spark, sf001):
    series = _series(spark, sf001)
    got = {r["term"]: r["coefficient"] for r in models.least_squares(series, "incidents", models.LINEAR_FEATURES).collect()}
    pdf = series.select("incidents", *models.LINEAR_FEATURES).toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].astype(float) for c in models.LINEAR_FEATURES])
    beta = np.linalg.lstsq(x, pdf["incidents"].astype(float), rcond=None)[0]
    for term, b in zip(["intercept", *models.LINEAR_FEATURES], beta):
        assert abs(got[term] - b) <= 1e-6 * max(1.0, abs(b))


def test_poisson_matches_newton(spark, sf001):
    series = _series(spark, sf001)
    got = {r["term"]: r["coefficient"] for r in catalog.daily_count_poisson_model(spark, sf001).collect()}
    pdf = series.select("incidents", *models.POISSON_FEATURES).toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].astype(float) for c in models.POISSON_FEATURES])
    y = pdf["incidents"].astype(float).to_numpy()
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(y.mean())
    for _ in range(100):
        mu = np.exp(x @ beta)
        step = np.linalg.solve(x.T @ (x * mu[:, None]), x.T @ (y - mu))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    for term, b in zip(["intercept", *models.POISSON_FEATURES], beta):
        assert abs(got[term] - b) <= 1e-6 * max(1.0, abs(b))


def test_clusters_cover_every_community_with_incidents(spark, sf001):
    out = catalog.community_profile_clusters(spark, sf001).collect()
    view = CityData(spark, sf001).incident_categories().select("community").distinct().count()
    assert len(out) == view
    assert {r["cluster"] for r in out} <= set(range(4))
    for r in out:
        shares = [r[c] for c in r.asDict() if c.startswith("share_")]
        assert abs(sum(shares) - 1.0) < 1e-9
