"""Full recompute of the batch side: raw tables to the five published views.

One run ingests the raw incidents and weather once, stages the daily
weather and the categorised incidents, and publishes every view as a new
version (readers switch to it; nothing they read is deleted).  The two
type views come from one aggregate at (type, year) grain, so the incident
weather rows are produced once and never stored.  Stream increments live
apart from the views and survive, unless a reset is requested.  Reports
that were absorbed into the batch data stay counted.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.operators import deltas, enrich, views
from citywx.plans import absorb
from citywx.plans.inputs import CityData, DeliveredFiles
from citywx.plans.ingest import ingest_incidents, ingest_weather
from citywx.schemas import CITY
from citywx.sources import store
from citywx.streaming.report_stream import reset_increments

VIEW_KEYS = {
    "community_year": ["community", "year"],
    "type_weather": ["primary_type"],
    "type_year": ["primary_type", "year"],
    "community_year_counts": ["community", "year"],
    "city_baseline": ["city"],
}


def refresh_all_views(spark: SparkSession, data_dir: str, root: str, city: str = CITY,
                      reset_stream_increments: bool = False) -> DataFrame:
    """Rebuild every view below ``root`` from the raw tables of ``data_dir``.

    Returns one row per view written: view, rows.
    """
    published, _ = rebuild_views(CityData(spark, data_dir, new_refresh_folder(root)), root, city)
    if reset_stream_increments:
        reset_increments(spark, root)
    return _sizes(published).select(F.col("result").alias("view"), "rows")


def refresh_from_files(spark: SparkSession, incidents: str, weather: str, stations: str, communities: str,
                       root: str, city: str = CITY) -> DataFrame:
    """Rebuild every view below ``root`` from delivered files: the incident
    CSV, the folder of weather files, the station list and the community CSV.

    The rejects are stored with the run.  Returns one row per view and per
    kind of rejects: result, rows, total (the incidents or days it counts).
    """
    d = DeliveredFiles(spark, incidents, weather, stations, communities, new_refresh_folder(root))
    published, rejects = rebuild_views(d, root, city)
    return _sizes(published | rejects)


def new_refresh_folder(root: str) -> str:
    """Where one refresh keeps its ingested and staged rows."""
    return f"{root.rstrip('/')}/runs/{store.new_version()}"


def _sizes(results: dict[str, DataFrame]) -> DataFrame:
    """Rows of each result and what its count column adds up to (rows, without one)."""
    def size(name: str, df: DataFrame) -> DataFrame:
        counts = [c for c in ("crime_count", "count") if c in df.columns]
        total = F.coalesce(F.sum(counts[0]), F.lit(0)) if counts else F.count(F.lit(1))
        return df.agg(F.count(F.lit(1)).alias("rows"), total.alias("total")).select(
            F.lit(name).alias("result"), "rows", "total")
    return reduce(DataFrame.unionByName, [size(name, df) for name, df in results.items()])


def rebuild_views(d: CityData, root: str, city: str = CITY) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Ingest the inputs ``d`` and publish all five views below ``root``;
    returns the views and the rejects, as stored."""
    spark, run = d.spark, d.run_folder

    def incident_side():
        incidents, incident_rejects = ingest_incidents(d)
        categories = store.stage(enrich.incident_categories(incidents, d.communities()), run, "incident_categories")
        return incidents, incident_rejects, store.stage(views.community_year(categories), run, "community_year_rows")

    def weather_side():
        observations, weather_rejects = ingest_weather(d)
        return weather_rejects, store.stage(enrich.build_daily_weather(observations, d.stations()), run, "daily_weather")

    # The two sides share nothing until the incident weather, so their jobs
    # run at the same time: the smaller weather side does not wait behind the
    # incident parse.
    with ThreadPoolExecutor(max_workers=2) as pool:
        incident_future, weather_future = pool.submit(incident_side), pool.submit(weather_side)
        incidents, incident_rejects, community_year = incident_future.result()
        weather_rejects, daily = weather_future.result()

    totals = store.stage(views.type_year_totals(enrich.incident_weather(incidents, daily)), run, "type_year_totals")
    outputs = {
        "community_year": community_year,
        "type_weather": views.type_weather_from_totals(totals),
        "type_year": views.type_year_from_totals(totals),
        "community_year_counts": community_year.select("community", "year", F.col("crime_count").alias("count")),
        "city_baseline": views.city_baseline(daily, city),
    }

    def publish(name: str) -> DataFrame:
        version = absorb.publish_batch_view(outputs[name], root, name, VIEW_KEYS[name])
        return store.read_view_version(spark, root, name, version)

    # The five views are independent small jobs: publish them together.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        published = dict(zip(outputs, pool.map(publish, outputs)))
    return published, {"incident_record_rejects": incident_rejects, "weather_line_rejects": weather_rejects}


def absorb_reports(spark: SparkSession, root: str, cutoff: str) -> None:
    """Move the reports received before ``cutoff`` (UTC) from the increments into the batch views below ``root``."""
    absorb.absorb_reports(spark, root, cutoff, VIEW_KEYS)


def current_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The newest version of each published view below ``root``."""
    return {name: store.read_view(spark, root, name) for name in VIEW_KEYS}


def views_with_increments(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """What report readers see: the published views below ``root`` with the
    report stream's stored increments (kept below the same root) added to
    the community-year and type-weather views, unless these count them already."""
    published = current_views(spark, root)
    published["community_year"] = deltas.current_community_year(
        published["community_year"], absorb.pending_increments(spark, root, "community_year"))
    published["type_weather"] = deltas.current_type_weather(
        published["type_weather"], absorb.pending_increments(spark, root, "type_weather"))
    return published
