"""Runnable jobs over a folder of raw input tables.

Every function takes a session and the folder holding the raw tables and
returns the job's result as a DataFrame.  Jobs that persist data write below
the shared folder of the session (see ``citywx.session``), each run in a
fresh folder of its own.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.functions.parse import to_wall_clock, utc_date
from citywx.operators import (
    answers, approx, deltas, enrich, forecast, ingest, master, messages, models, near_repeats, quality, reconcile,
    report_accuracy, reports, station_weather, submissions, suggest, trends, views,
)
from citywx.plans import absorb, deliveries, guard
from citywx.plans import ingest as plan_ingest
from citywx.plans import refresh, weather_deliveries
from citywx.plans.inputs import CityData
from citywx.schemas import CITY, DAILY_WEATHER_SCHEMA, MESSAGE_SCHEMA, RAW_TABLE_SCHEMAS, REPORT_FIRST_YEAR, REPORT_LAST_YEAR
from citywx.session import new_run_folder
from citywx.sources import archive, delimited, store
from citywx.sources.tables import read_table_stream
from citywx.sources.topic import FILES_PER_TRIGGER, publish_reports, read_report_stream
from citywx.streaming import form_watch, recovery, report_stream

HOT_COMMUNITY = "NORTH POINT GATE"
YEARS = (REPORT_FIRST_YEAR, REPORT_LAST_YEAR)


# ----------------------------------------------------------------------------
# Ingest and dimensions
# ----------------------------------------------------------------------------

def ingest_incident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the incident extract, quarantine unparsable rows and persist the
    incident master table; returns the stored master."""
    return plan_ingest.ingest_incidents(CityData(spark, data_dir))[0]


def incident_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw incident rows the ingest does not keep, with the reason."""
    return ingest.incident_rejects(CityData(spark, data_dir).classified_incidents())


def ingest_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the weather lines, quarantine malformed ones and persist the
    observations partitioned by file year; returns the stored observations."""
    return plan_ingest.ingest_weather(CityData(spark, data_dir))[0]


def weather_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather lines the ingest does not keep, with the reason."""
    return ingest.weather_rejects(CityData(spark, data_dir).raw("weather_lines"))


def load_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station list lines with a short call sign, typed."""
    return CityData(spark, data_dir).stations()


def load_community_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community dimension, name first and code second."""
    return CityData(spark, data_dir).communities()


def observations_of_file_year(spark: SparkSession, data_dir: str, file_year: int = 2010) -> DataFrame:
    """Per-station summary of one stored file year; the filter on the
    partition column means only that year's files are read."""
    stored = ingest_weather_lines(spark, data_dir)
    return (
        stored.filter(F.col("file_year") == file_year)
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("observations"),
             F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )


def upsert_incident_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract into a stored incident master holding the current
    version of each id; returns the master as stored after the merge."""
    d = CityData(spark, data_dir)
    root = new_run_folder(spark, "master")
    version = master.merge_into_master(spark, root, master.versioned_incidents(d.incidents(extra=("updated_on",))))
    return store.read_view_version(spark, root, master.MASTER_VIEW, version)


def incident_master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct version of incidents re-issued with another updated_on,
    to audit what the master replaced."""
    d = CityData(spark, data_dir)
    return master.version_history(d.stage("incident_versions", lambda: master.distinct_versions(
        master.versioned_incidents(d.incidents(extra=("updated_on",))))))


def apply_incident_delivery(spark: SparkSession, data_dir: str, cut: str = "2016-01-01 00:00:00") -> DataFrame:
    """Merge the incidents updated from ``cut`` (UTC) on into a master made of the
    earlier ones; returns the counts per community and year before and after."""
    d = CityData(spark, data_dir)
    rows = d.stage("versioned_incidents", lambda: master.versioned_incidents(d.incidents(extra=("updated_on",))))
    late = F.col("updated_on") >= F.lit(f"{cut}Z").cast("timestamp")
    root = new_run_folder(spark, "master")
    first, second = [deliveries.apply_delivery(spark, root, rows.filter(part), d.communities()) for part in (~late, late)]
    return deliveries.count_changes(deliveries.delivery_counts(spark, root, first),
                                    deliveries.delivery_counts(spark, root, second))


def guarded_incident_refresh(spark: SparkSession, data_dir: str, limit: float = guard.REJECT_LIMIT) -> DataFrame:
    """The extract delivered year by year of its last update, holding back deliveries with over ``limit`` percent rejects.

    Returns for each delivery its rows, its rejects, whether it was published,
    and how many incidents the counts per community and year then hold.
    """
    d = CityData(spark, data_dir)
    root = new_run_folder(spark, "master")
    fields = ingest.incident_fields(d.raw("incident_records"), ("updated_on",))
    by_year = d.stage("deliveries", lambda: fields.withColumn(
        "delivery_year", F.year(utc_date(to_wall_clock(F.col("updated_on"))))).filter("delivery_year IS NOT NULL"))
    results = []
    for (year,) in by_year.select("delivery_year").distinct().orderBy("delivery_year").collect():
        delivery = by_year.filter(F.col("delivery_year") == year).drop("delivery_year")
        verdict = guard.publish_if_sound(spark, root, delivery, d.communities(), limit)
        counted = deliveries.delivery_counts(spark, root, verdict.version).agg(F.sum("count")).first()[0] if verdict.version else 0
        results.append((year, verdict.rows, verdict.rejected, verdict.published, counted or 0))
    return spark.createDataFrame(results, "delivery_year int, rows bigint, rejected bigint, published boolean, view_total bigint")


def apply_weather_delivery(spark: SparkSession, data_dir: str, lines: int = 150) -> DataFrame:
    """Weather files delivered twice, first up to line number ``lines`` and then whole.

    Returns the daily weather after both deliveries beside what it was before the second.  The city
    baseline and the type views follow each delivery.
    """
    d = CityData(spark, data_dir)
    root = new_run_folder(spark, "weather")
    incident_days = d.stage("incident_days", lambda: views.type_days(d.incidents()))
    delivered = d.raw("weather_lines")
    versions = []
    for part in (delivered.filter(F.col("line_no") <= lines), delivered):
        versions.append(weather_deliveries.apply_delivery(spark, root, part, d.stations()))
        weather_deliveries.publish_weather_views(spark, root, incident_days, refresh.VIEW_KEYS)
    return weather_deliveries.weather_changes(*[store.read_view_version(spark, root, weather_deliveries.DAILY_VIEW, v) for v in versions])


# ----------------------------------------------------------------------------
# Enrichment (staged inputs of the views)
# ----------------------------------------------------------------------------

def build_daily_weather(spark: SparkSession, data_dir: str, text: str = "CHICAGO") -> DataFrame:
    """Daily city weather, staged for later jobs."""
    d = CityData(spark, data_dir)
    if text == "CHICAGO":
        return d.daily_weather
    return store.stage(enrich.build_daily_weather(d.observations(), d.stations(), text), d.run_folder,
                       "daily_weather_" + "".join(ch for ch in text if ch.isalnum()))


def build_incident_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with community names and category indicators, staged."""
    d = CityData(spark, data_dir)
    return store.stage(d.incident_categories(), d.run_folder, "incident_categories")


def build_incident_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with the day's city weather, staged."""
    d = CityData(spark, data_dir)
    return store.stage(d.incident_weather(), d.run_folder, "incident_weather")


def incident_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with the weather of the nearest station that reported that day."""
    d = CityData(spark, data_dir)
    # Read twice, for the map cells and for the incidents themselves: parse once.
    return station_weather.nearest_station_weather(
        d.stage_incidents(), d.observations(), station_weather.station_positions(d.raw("station_lines")))


def incident_last_known_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident with the last city weather known on its day."""
    d = CityData(spark, data_dir)
    return enrich.incident_last_known_weather(d.stage_incidents(), d.daily_weather)


def stage_delimited_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather written as headerless comma text and read back by position."""
    d = CityData(spark, data_dir)
    path = f"{d.run_folder}/daily_weather_text"
    delimited.write_delimited(d.daily_weather.select(*DAILY_WEATHER_SCHEMA.fieldNames()), path)
    return delimited.read_delimited(spark, path, DAILY_WEATHER_SCHEMA)


# ----------------------------------------------------------------------------
# Views
# ----------------------------------------------------------------------------

def _publish(spark: SparkSession, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    root = new_run_folder(spark, "warehouse")
    version = store.publish_view(df, root, name, keys)
    return store.read_view_version(spark, root, name, version)


def publish_community_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts per community and year, published as a view."""
    df = views.community_year(CityData(spark, data_dir).incident_categories())
    return _publish(spark, df, "community_year", ["community", "year"])


def publish_type_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw type: count, mean temperature and weather-day counts, published."""
    df = views.type_weather(CityData(spark, data_dir).incident_weather())
    return _publish(spark, df, "type_weather", ["primary_type"])


def publish_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts per raw type and year over incidents with weather, published."""
    df = views.type_year(CityData(spark, data_dir).incident_weather())
    return _publish(spark, df, "type_year", ["primary_type", "year"])


def publish_community_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain incident counts per community and year, published."""
    df = views.community_year_counts(CityData(spark, data_dir).incident_categories())
    return _publish(spark, df, "community_year_counts", ["community", "year"])


def publish_city_baseline(spark: SparkSession, data_dir: str, city: str = CITY) -> DataFrame:
    """The city's weather baseline over all weather days, published."""
    df = views.city_baseline(CityData(spark, data_dir).daily_weather, city)
    return _publish(spark, df, "city_baseline", ["city"])


def view_point_lookup(spark: SparkSession, data_dir: str, community: str = HOT_COMMUNITY,
                      year: int = 2010) -> DataFrame:
    """One row of the published community-year view, fetched by key."""
    view = publish_community_year(spark, data_dir)
    return store.lookup(view, community=community, year=year)


# ----------------------------------------------------------------------------
# Report stream increments computed in batch, and the current views
# ----------------------------------------------------------------------------

def _decoded(d: CityData) -> DataFrame:
    return messages.decode_reports(d.raw("report_messages"))


def _current_community_year(d: CityData) -> DataFrame:
    return deltas.current_community_year(views.community_year(d.incident_categories()),
                                         deltas.community_year_deltas(_decoded(d)))


def _current_type_weather(d: CityData) -> DataFrame:
    return deltas.current_type_weather(views.type_weather(d.incident_weather()),
                                       deltas.type_weather_deltas(_decoded(d)))


def decode_report_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed report messages as typed reports, each message once."""
    return _decoded(CityData(spark, data_dir))


def report_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages that cannot be decoded, with the reason."""
    return messages.message_rejects(CityData(spark, data_dir).raw("report_messages"))


def community_year_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community-year increments from all decoded reports."""
    return deltas.community_year_deltas(_decoded(CityData(spark, data_dir)))


def type_weather_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-weather increments from all decoded reports."""
    return deltas.type_weather_deltas(_decoded(CityData(spark, data_dir)))


def current_community_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch community-year view plus report increments."""
    return _current_community_year(CityData(spark, data_dir))


def current_type_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch type-weather view plus report increments."""
    return _current_type_weather(CityData(spark, data_dir))


def refresh_all_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all five views from the raw tables into a fresh warehouse."""
    return refresh.refresh_all_views(spark, data_dir, new_run_folder(spark, "warehouse"))


# ----------------------------------------------------------------------------
# Archives
# ----------------------------------------------------------------------------

def _incident_archive(spark: SparkSession, data_dir: str) -> str:
    d = CityData(spark, data_dir)
    path = f"{d.run_folder}/incident_archive"
    archive.export_incidents(d.incidents(), path)
    return path


def export_incident_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ingested incidents as a binary archive; returns its records
    as stored (key, value)."""
    path = _incident_archive(spark, data_dir)
    return archive.read_sequence_file(spark, path, with_keys=True)


def import_incident_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ingested incidents to an archive and read it back."""
    return archive.import_incidents(spark, _incident_archive(spark, data_dir))


def _weather_archives(spark: SparkSession, data_dir: str) -> str:
    stored = ingest_weather_lines(spark, data_dir)
    years = sorted(r[0] for r in stored.select("file_year").distinct().collect())
    folder = f"{new_run_folder(spark, 'archive')}/weather"
    archive.export_observations(stored, folder, years)
    return folder


def export_weather_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write observations as one archive per file year; returns the records
    per file year as read back."""
    folder = _weather_archives(spark, data_dir)
    return archive.import_observations(spark, folder).groupBy("file_year").agg(
        F.count(F.lit(1)).alias("records"))


def import_weather_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export observations per file year and read all years back."""
    return archive.import_observations(spark, _weather_archives(spark, data_dir))


# ----------------------------------------------------------------------------
# The report stream
# ----------------------------------------------------------------------------

def _stream_reports(spark: SparkSession, data_dir: str) -> str:
    """Consume the report topic table to the end under a fresh checkpoint;
    returns the root holding the increments."""
    root = new_run_folder(spark, "stream")
    source = read_table_stream(spark, data_dir, "report_messages", MESSAGE_SCHEMA, FILES_PER_TRIGGER)
    report_stream.run_report_stream(source, root, f"{root}/checkpoint")
    return root


def stream_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community-year increments kept by the report stream."""
    return report_stream.read_increments(spark, _stream_reports(spark, data_dir), "community_year")


def stream_type_weather_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-weather increments kept by the report stream."""
    return report_stream.read_increments(spark, _stream_reports(spark, data_dir), "type_weather")


def stream_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the report stream quarantined, with the reason."""
    return report_stream.read_increments(spark, _stream_reports(spark, data_dir), "rejects")


def stream_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the report stream: messages received, copies and
    earlier messages dropped, new messages decoded or rejected, attempts."""
    return report_stream.read_audit(spark, _stream_reports(spark, data_dir))


def recover_rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that the stream set aside for a comma in the community name, brought back into the counts."""
    root = _stream_reports(spark, data_dir)
    recovery.recover_reports(spark, root, CityData(spark, data_dir).communities())
    return report_stream.recovered_reports(spark, root).select("partition", "offset", "year", "primary_type", "community")


def report_arrivals_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per hour of message time, decoded and rejected, from the stream."""
    return report_stream.read_increments(spark, _stream_reports(spark, data_dir), "arrivals")


# ----------------------------------------------------------------------------
# Reports
# ----------------------------------------------------------------------------

def community_report(spark: SparkSession, data_dir: str, community: str = HOT_COMMUNITY) -> DataFrame:
    """One community's category counts for 2006-2016 from the current view."""
    return reports.community_report(_current_community_year(CityData(spark, data_dir)), community, YEARS)


def community_type_report(spark: SparkSession, data_dir: str, community: str = HOT_COMMUNITY,
                          form_type: str = "THEFT") -> DataFrame:
    """One community's count of one category for 2006-2016."""
    return reports.community_type_report(_current_community_year(CityData(spark, data_dir)), community,
                                         form_type, YEARS)


def type_weather_report(spark: SparkSession, data_dir: str, form_type: str = "THEFT") -> DataFrame:
    """Weather on one type's incident days next to the city average, as text."""
    d = CityData(spark, data_dir)
    return reports.type_weather_report(_current_type_weather(d), views.city_baseline(d.daily_weather), form_type)


def answer_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged report request dispatched to its report: kind and rows returned.

    The current views are staged first: every request joins to them, so
    their size is checked on stored data and they are computed once.
    """
    d = CityData(spark, data_dir)
    # The two views share no job: stage them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        cy_future = pool.submit(d.stage, "current_community_year", lambda: _current_community_year(d))
        tw_future = pool.submit(d.stage, "current_type_weather", lambda: _current_type_weather(d))
        cy, tw = cy_future.result(), tw_future.result()
    baseline = d.stage("city_baseline", lambda: views.city_baseline(d.daily_weather))
    requests = d.raw("report_requests")
    # Every request's report rows, stored for delivery to the requesters.
    delivered = d.stage("report_rows", lambda: reports.request_report_rows(requests, cy, tw, baseline, YEARS))
    return reports.answer_requests(requests, cy, tw, baseline, YEARS, report_rows=delivered)


def serve_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged report request answered in full, line by line, from the
    published views and the stream's stored increments.

    Requests that ask for no report are stored with an error for their senders.
    """
    root = new_run_folder(spark, "serving")
    refresh.refresh_all_views(spark, data_dir, root)
    source = read_table_stream(spark, data_dir, "report_messages", MESSAGE_SCHEMA, FILES_PER_TRIGGER)
    report_stream.run_report_stream(source, root, f"{root}/checkpoint")
    served = refresh.views_with_increments(spark, root)
    requests = CityData(spark, data_dir).raw("report_requests")
    store.stage(answers.request_errors(requests), root, "request_errors")
    return answers.answer_lines(requests, served["community_year"], served["type_weather"], served["city_baseline"],
                                YEARS)


def absorb_reports_into_batch(spark: SparkSession, data_dir: str, cutoff: str = "2016-07-01 00:00:00") -> DataFrame:
    """Reports received before ``cutoff`` (UTC) moved from the stream's increments into the batch views.

    Returns what readers then see per community and year, split into batch and increments.
    """
    root = new_run_folder(spark, "serving")
    refresh.refresh_all_views(spark, data_dir, root)
    source = read_table_stream(spark, data_dir, "report_messages", MESSAGE_SCHEMA, FILES_PER_TRIGGER)
    report_stream.run_report_stream(source, root, f"{root}/checkpoint")
    refresh.absorb_reports(spark, root, cutoff)
    batch = store.read_view(spark, root, "community_year").select("community", "year", F.col("crime_count").alias("batch_count"))
    increments = absorb.pending_increments(spark, root, "community_year").select("community", "year", F.col("crime_count").alias("pending"))
    return deltas.merge_counts(
        batch.withColumn("pending", F.lit(0)), increments.withColumn("batch_count", F.lit(0)), ["community", "year"],
        ("batch_count", "pending")).withColumn("crime_count", F.col("batch_count") + F.col("pending"))


def reconcile_reports_with_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that official incidents also cover, and the counts without them."""
    d = CityData(spark, data_dir)
    categories = d.stage("incident_categories", d.incident_categories)
    reported = d.stage("decoded_reports", lambda: _decoded(d))
    current = deltas.current_community_year(views.community_year(categories), deltas.community_year_deltas(reported))
    return reconcile.corrected_counts(reconcile.covered_reports(reported, categories), current)


# ----------------------------------------------------------------------------
# Submissions
# ----------------------------------------------------------------------------

def validate_form_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posted form accepted or rejected with a reason."""
    validated = submissions.validate_posts(CityData(spark, data_dir).raw("form_posts"))
    return validated.select("post_id", "accepted", "reject_reason")


def double_submissions(spark: SparkSession, data_dir: str, gap_seconds: int = 10) -> DataFrame:
    """Forms that were probably sent twice, from the stream of submitted forms."""
    root = new_run_folder(spark, "forms")
    posts = read_table_stream(spark, data_dir, "form_posts", RAW_TABLE_SCHEMAS["form_posts"], FILES_PER_TRIGGER)
    form_watch.watch_forms(posts, root, f"{root}/checkpoint", gap_seconds)
    return store.read_view(spark, root, form_watch.VIEW)


def suggest_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed community that each unknown name in posts, reports and requests most likely means."""
    d = CityData(spark, data_dir)
    names = d.stage("community_names_sent", lambda: suggest.name_counts(
        posts=d.raw("form_posts"), reports=_decoded(d), requests=d.raw("report_requests").filter("community <> 'empty'")))
    return suggest.suggest_communities(names, d.communities())


def submit_form_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted forms as comma-joined report messages, published to a text
    topic sink in a run folder, with rejected posts and their reasons stored
    for their senders; returns (post_id, value)."""
    d = CityData(spark, data_dir)
    out = _submitted_posts(d)
    publish_reports(out, "text", {"path": f"{d.run_folder}/topic"})
    return out


def _submitted_posts(d: CityData) -> DataFrame:
    """Messages of the accepted posts; rejected ones are stored with the reason, for their senders."""
    validated = d.stage("validated_posts", lambda: submissions.validate_posts(d.raw("form_posts")))
    store.stage(validated.filter(~F.col("accepted")).select("post_id", "reject_reason"), d.run_folder, "rejected_posts")
    return store.stage(submissions.report_messages_of_posts(validated), d.run_folder, "submitted")


def form_posts_to_views(spark: SparkSession, data_dir: str, kafka: dict | None = None) -> DataFrame:
    """Submitted forms carried all the way: validated, published to the report
    topic, consumed from it and added to the counts readers see.

    ``kafka`` holds the options of an empty topic to write to (``topic``) and
    read from (``subscribe``); without it a folder of the run stands in.
    """
    d = CityData(spark, data_dir)
    fmt, options = ("kafka", kafka) if kafka else ("parquet", {"path": f"{d.run_folder}/topic"})
    publish_reports(_submitted_posts(d), fmt, options)
    source = read_report_stream(spark, fmt, kafka, options.get("path"))
    report_stream.run_report_stream(source, d.run_folder, f"{d.run_folder}/checkpoint")
    reported = report_stream.read_increments(spark, d.run_folder, "community_year")
    batch = views.community_year(d.incident_categories()).select(
        "community", "year", F.col("crime_count").alias("batch_count"))
    batch_count = F.coalesce("batch_count", F.lit(0))
    return reported.join(batch, ["community", "year"], "left").select(
        "community", "year", batch_count.alias("batch_count"), F.col("crime_count").alias("reported"),
        (batch_count + F.col("crime_count")).alias("crime_count"))


# ----------------------------------------------------------------------------
# Data quality
# ----------------------------------------------------------------------------

def duplicate_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes listed more than once."""
    return quality.duplicate_station_codes(CityData(spark, data_dir).stations())


def unlisted_weather_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting stations missing from the station list."""
    d = CityData(spark, data_dir)
    return quality.unlisted_weather_stations(d.observations(), d.stations())


def duplicate_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-years delivered in more than one file."""
    return quality.duplicate_weather_files(CityData(spark, data_dir).raw("weather_lines"))


def unmatched_incident_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested incidents whose community code no community row lists."""
    d = CityData(spark, data_dir)
    return quality.unmatched_incident_communities(d.incidents(), d.communities())


def incident_days_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates with incidents but no city weather."""
    d = CityData(spark, data_dir)
    return quality.incident_days_without_weather(d.incidents(), d.daily_weather)


def city_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: city stations, weather days and pairs behind the daily weather."""
    d = CityData(spark, data_dir)
    return quality.city_station_coverage(enrich.city_observation_pairs(d.observations(), d.stations()))


def repeated_incident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident ids on more than one raw row."""
    return quality.repeated_incident_records(CityData(spark, data_dir).raw("incident_records"))


# ----------------------------------------------------------------------------
# Trends and comparisons
# ----------------------------------------------------------------------------

def type_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change per raw type."""
    view = views.type_year(CityData(spark, data_dir).incident_weather())
    return trends.year_over_year(view, ["primary_type"], "count")


def community_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change per community."""
    view = views.community_year(CityData(spark, data_dir).incident_categories())
    return trends.year_over_year(view, ["community"], "crime_count")


def top_communities_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten communities with the most incidents each year."""
    view = views.community_year(CityData(spark, data_dir).incident_categories())
    return trends.top_communities_by_year(view, 10)


def top_blocks_by_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty blocks with the most ingested incidents."""
    return trends.top_blocks(CityData(spark, data_dir).incidents(extra=("block",)), 20)


def type_weather_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: weather shares of its incident days and rain against the city."""
    d = CityData(spark, data_dir)
    return trends.type_weather_comparison(views.type_weather(d.incident_weather()),
                                          views.city_baseline(d.daily_weather))


def daily_incident_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incident counts beside the day's weather, days without incidents included."""
    d = CityData(spark, data_dir)
    series = trends.daily_incident_weather(d.incidents(), d.daily_weather)
    return series.select("date", "incidents", "mean_temperature", "rain", "snow", "clear")


def incidents_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per day by ten-degree band of daily mean temperature."""
    d = CityData(spark, data_dir)
    return trends.incidents_by_temperature_band(trends.daily_incident_weather(d.incidents(), d.daily_weather))


def incidents_by_hour_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day profile per raw type."""
    return trends.incidents_by_hour_and_type(CityData(spark, data_dir).incidents())


def monthly_community_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts per community and calendar month."""
    return trends.monthly_community_counts(CityData(spark, data_dir).incident_categories())


def incident_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts by community, category and period with every subtotal."""
    return trends.incident_subtotals(CityData(spark, data_dir).incident_categories())


def near_repeat_incidents(spark: SparkSession, data_dir: str, days: int = 14, km: float = 0.4) -> DataFrame:
    """Incidents that another of the same type precedes close by, within ``days`` and ``km``."""
    d = CityData(spark, data_dir)
    current = master.latest_versions(master.versioned_incidents(d.incidents(extra=("updated_on",))))
    places = d.stage("incident_places", lambda: near_repeats.incident_places(current))
    return near_repeats.near_repeats(places, days, km).select("id", "date", "primary_type", "previous_id", "days_since", "distance_km")


def reported_weather_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the weather that people report agrees with the city's observed weather."""
    d = CityData(spark, data_dir)
    return report_accuracy.reported_weather_accuracy(_decoded(d), d.daily_weather)


def forecast_community_incidents(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Incidents to expect per community and month of ``year``, beside those there were."""
    d = CityData(spark, data_dir)
    monthly = d.stage("monthly_counts", lambda: trends.monthly_community_counts(d.incident_categories()))
    return forecast.forecast_incidents(monthly, year)


def weather_condition_incident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per day with and without each weather condition."""
    d = CityData(spark, data_dir)
    return trends.weather_condition_rates(trends.daily_incident_weather(d.incidents(), d.daily_weather))


def community_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community: incidents per day on rainy, snowy and dry days."""
    d = CityData(spark, data_dir)
    return trends.community_weather_sensitivity(d.incident_categories(), d.daily_weather)


def approx_distinct_blocks_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct blocks per raw type."""
    return approx.approx_distinct_blocks_per_type(CityData(spark, data_dir).incidents(extra=("block",)))


def approx_type_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature quartiles over each type's incidents."""
    return approx.approx_temperature_quartiles(CityData(spark, data_dir).incident_weather())


def daily_count_weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of daily incidents on the day's weather."""
    d = CityData(spark, data_dir)
    series = trends.daily_incident_weather(d.incidents(), d.daily_weather)
    return models.least_squares(series, "incidents", models.LINEAR_FEATURES)


def daily_count_poisson_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson regression of daily incidents on temperature, rain and snow."""
    d = CityData(spark, data_dir)
    series = trends.daily_incident_weather(d.incidents(), d.daily_weather)
    return models.poisson_regression(series, "incidents", models.POISSON_FEATURES)


def community_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Communities clustered by their category mix."""
    view = views.community_year(CityData(spark, data_dir).incident_categories())
    return models.community_clusters(view, k)
