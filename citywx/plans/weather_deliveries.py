"""New deliveries of weather files brought into the daily weather and its views.

A delivery is stored as a part of its own, beside those before it, and a file
counts as its newest part has it.  Only days on which the delivered files say
something new are computed again, from all stored observations of these days:
a maximum cannot be corrected otherwise.  The part and the new daily weather
are announced as one version, so a delivery that failed half-way is simply
applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.operators import enrich, ingest, views
from citywx.plans import absorb
from citywx.schemas import CITY
from citywx.sources import store

DAILY_VIEW = "daily_weather"
FILES, OBSERVATIONS = "weather_files", "weather_observations"
MEASURED = [c for c in ingest.OBSERVATION_COLUMNS if c != "file_year"]


def _parts(spark: SparkSession, root: str, name: str, versions: list[str]) -> DataFrame:
    """The stored parts of ``name`` with their version."""
    return spark.read.option("basePath", store.view_path(root, name)).parquet(
        *[f"{store.view_path(root, name)}/version={v}" for v in versions]).withColumn("version", F.col("version").cast("string"))


def current_observations(spark: SparkSession, root: str, versions: list[str]) -> DataFrame:
    """The observations of every stored file, as its newest part among ``versions`` has them."""
    newest = _parts(spark, root, FILES, versions).groupBy("file_name").agg(F.max("version").alias("version"))
    return _parts(spark, root, OBSERVATIONS, versions).join(newest, ["file_name", "version"]).drop("version")


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Dates on which two sets of observations differ, repeats counted."""
    both = before.select(*MEASURED, F.lit(-1).alias("n")).unionByName(after.select(*MEASURED, F.lit(1).alias("n")))
    return both.groupBy(*MEASURED).agg(F.sum("n").alias("n")).filter("n <> 0").select("date").distinct()


def apply_delivery(spark: SparkSession, root: str, lines: DataFrame, stations: DataFrame) -> str:
    """Merge delivered weather ``lines`` (file_name, line_no, line) into the stored files and the daily weather.

    A delivered file replaces the stored file of the same name.  Returns the new version of the daily
    weather, which also has the number of observation and station pairs of each day.
    """
    old, new = store.versions(spark, root, DAILY_VIEW), store.new_version()
    typed = ingest.typed_once(ingest.classify_weather_lines(ingest.weather_file_lines(lines)), ingest.WEATHER_PARSED)
    # Sorted by date, so that later deliveries read little more than the days they change.
    store.write_version(typed.filter(F.col("reason").isNull()).select("file_name", *MEASURED), root, OBSERVATIONS, new, ["date"], global_order=False)
    store.write_version(lines.select("file_name").distinct(), root, FILES, new, ["file_name"], global_order=False)
    delivered = store.read_view_version(spark, root, OBSERVATIONS, new)

    current = current_observations(spark, root, [*old, new])
    kept = None
    if old:
        files = store.read_view_version(spark, root, FILES, new)
        before = current_observations(spark, root, old).join(files, "file_name", "left_semi")
        days = store.stage(changed_days(before, delivered), f"{root.rstrip('/')}/deliveries", f"weather_days_{new}")
        first, last = days.agg(F.min("date"), F.max("date")).first()
        current = current.filter(F.col("date").between(F.lit(first), F.lit(last))).join(days, "date", "left_semi")
        kept = store.read_view_version(spark, root, DAILY_VIEW, old[-1]).join(days, "date", "left_anti")
    daily = enrich.daily_weather(enrich.city_observation_pairs(current, stations), F.count(F.lit(1)).alias("pairs"))
    store.write_version(kept.unionByName(daily) if old else daily, root, DAILY_VIEW, new, ["date"])
    store.announce_version(spark, root, DAILY_VIEW, new)
    return new


def publish_weather_views(spark: SparkSession, root: str, incident_days: DataFrame, keys: dict[str, list[str]], city: str = CITY) -> None:
    """Bring the city baseline and both type views up to date with the stored daily weather.

    ``incident_days`` holds the incidents per type and day (``views.type_days``), so no incident is read again.
    """
    daily = store.read_view(spark, root, DAILY_VIEW)
    totals = store.stage(views.type_year_totals_of_days(incident_days, daily), f"{root.rstrip('/')}/deliveries", f"type_years_{store.new_version()}")
    outputs = {"city_baseline": views.city_baseline(daily, city), "type_weather": views.type_weather_from_totals(totals),
               "type_year": views.type_year_from_totals(totals)}
    for name, view in outputs.items():
        absorb.publish_batch_view(view, root, name, keys[name])


def weather_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The daily weather ``after`` a delivery beside the pairs and temperature of each day ``before`` it."""
    previous = before.select("date", F.col("pairs").alias("previous_pairs"), F.col("mean_temperature").alias("previous_temperature"))
    columns = [c for c in after.columns if c not in ("date", "pairs")]
    return after.join(previous, "date", "left").select(
        "date", F.coalesce("previous_pairs", F.lit(0)).alias("previous_pairs"), "pairs", "previous_temperature", *columns)
