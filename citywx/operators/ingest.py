"""Typing of the raw inputs: incident extract, weather lines, station list, communities.

Each raw input is classified row by row with column expressions: a row is
either typed and kept, or given the first reason it cannot be kept.  The
kept rows and the rejects come from the same classification, so together
they account for every input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citywx.functions.parse import (
    fixed_width, flag_at, to_double, to_int, to_truncated_long, to_wall_clock, utc_date, utc_hour,
    yyyymmdd_to_date,
)
from citywx.schemas import (
    CITY, FLAGS, INCIDENT_POSITIONS, MEASURE_MISSING, STATE, TEMPERATURE_MISSING,
)

# --------------------------------------------------------------------------
# Incidents
# --------------------------------------------------------------------------

# Further raw positions some analyses read next to the ingested fields.
EXTRA_INCIDENT_POSITIONS = {"block": 3, "updated_on": 18}

INCIDENT_COLUMNS = (
    "id", "date", "hour", "primary_type", "description", "city", "state",
    "community_code", "latitude", "longitude",
)
# Columns of the classified extract computed by parsing (the rest are copied).
INCIDENT_PARSED = ("id", "date", "hour", "community_code", "latitude", "longitude", "raw_id", "reason")


def incident_fields(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select the fields the ingest reads, by CSV position, as text.

    ``raw`` holds the extract's columns in file order (as read from the CSV
    or from a table of the same layout); column names are not relied on.
    ``extra`` names further positions from EXTRA_INCIDENT_POSITIONS.
    """
    names = raw.columns
    positions = dict(INCIDENT_POSITIONS)
    positions.update({k: EXTRA_INCIDENT_POSITIONS[k] for k in extra})
    return raw.select(*[F.col(f"`{names[p]}`").cast("string").alias(n) for n, p in positions.items()])


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def _degrees(c: Column, truncate: bool) -> Column:
    return c.cast("long").cast("double") if truncate else c


def classify_incidents(fields: DataFrame, city: str = CITY, state: str = STATE,
                       truncate_coordinates: bool = False) -> DataFrame:
    """Type the incident fields and add ``reason`` (null for a kept row).

    Reasons, first that applies: 'incomplete' (community area, latitude or
    longitude null or empty), 'bad_id', 'bad_timestamp', 'bad_number'.
    Coordinates stay full doubles unless ``truncate_coordinates`` asks for
    whole degrees (truncated toward zero), as some downstream tools expect.
    """
    ts = to_wall_clock(F.col("occurred_at"))
    typed = fields.select(
        "*",
        to_truncated_long(F.col("id")).alias("_id"),
        ts.alias("_ts"),
        to_int(F.col("community_area")).alias("_code"),
        to_double(F.col("latitude")).alias("_lat"),
        to_double(F.col("longitude")).alias("_lon"),
    )
    reason = (
        F.when(_missing(F.col("community_area")) | _missing(F.col("latitude")) | _missing(F.col("longitude")),
               "incomplete")
        .when(F.col("_id").isNull(), "bad_id")
        .when(F.col("_ts").isNull(), "bad_timestamp")
        .when(F.col("_code").isNull() | F.col("_lat").isNull() | F.col("_lon").isNull(), "bad_number")
    )
    extra = [c for c in fields.columns if c in EXTRA_INCIDENT_POSITIONS]
    return typed.select(
        F.col("_id").alias("id"),
        utc_date(F.col("_ts")).alias("date"),
        utc_hour(F.col("_ts")).alias("hour"),
        "primary_type",
        "description",
        F.lit(city).alias("city"),
        F.lit(state).alias("state"),
        F.col("_code").alias("community_code"),
        _degrees(F.col("_lat"), truncate_coordinates).alias("latitude"),
        _degrees(F.col("_lon"), truncate_coordinates).alias("longitude"),
        F.col("id").alias("raw_id"),
        reason.alias("reason"),
        *extra,
    )


def typed_once(classified: DataFrame, parsed: tuple[str, ...]) -> DataFrame:
    """The classified rows with their ``parsed`` columns behind a generator.

    Catalyst pushes a filter on ``reason`` below the typing projection and
    then evaluates the parse twice (once for the filter, once for the
    output).  Passing the parsed columns through ``inline`` of a one-element
    array ends that pushdown, so every row is parsed exactly once (measured:
    about half the time of the plain filter).  The other columns stay
    outside the generator, so unused raw text is still pruned from the scan.
    """
    others = [F.col(f"`{c}`") for c in classified.columns if c not in parsed]
    packed = F.struct(*[F.col(f"`{c}`") for c in parsed])
    return classified.select(*others, F.inline(F.array(packed)))


def with_outcome(classified: DataFrame) -> DataFrame:
    """Add ``outcome``: 'kept' or 'rejected', for writing both in one pass."""
    return classified.withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected")))


def kept_incidents(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The typed incident rows the ingest keeps."""
    return typed_once(classified, INCIDENT_PARSED).filter(F.col("reason").isNull()).select(*INCIDENT_COLUMNS, *extra)


def incident_rejects(classified: DataFrame) -> DataFrame:
    """Rows the ingest does not keep: the raw id text and the reason."""
    once = typed_once(classified, INCIDENT_PARSED)
    return once.filter(F.col("reason").isNotNull()).select(F.col("raw_id").alias("id"), "reason")


def ingest_incidents(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw extract to typed incidents (incomplete and unparsable rows left out)."""
    return kept_incidents(classify_incidents(incident_fields(raw, extra)), extra)


def drop_incomplete_incidents(incidents: DataFrame) -> DataFrame:
    """Typed incidents without community code, latitude or longitude are dropped."""
    return incidents.dropna(subset=["community_code", "latitude", "longitude"])


# --------------------------------------------------------------------------
# Weather lines
# --------------------------------------------------------------------------

WEATHER_FILE_NAME = r"^([0-9]+)-([0-9]+)-([0-9]+)"
WEATHER_LINE_LENGTH = 138


def weather_file_lines(lines: DataFrame) -> DataFrame:
    """Lines of files named like weather files, without each file's header.

    ``lines`` has file_name, line and, when known, line_no (0 for a header).
    Without line_no the headers are taken to be gone already.
    """
    kept = lines.filter(F.col("file_name").rlike(WEATHER_FILE_NAME))
    if "line_no" in lines.columns:
        kept = kept.filter(F.col("line_no") > 0)
    return kept


def classify_weather_lines(lines: DataFrame) -> DataFrame:
    """Type observation lines and add ``reason`` (null for a kept row).

    Reasons, first that applies: 'short_line' (under 138 characters),
    'bad_value' (station, date or a measure does not parse) and
    'missing_measure' (a 9999.9 / 999.9 sentinel; the whole row goes).
    """
    line = F.col("line")
    station = to_int(fixed_width(line, 0, 6), allow_spaces=True)
    date = yyyymmdd_to_date(F.trim(fixed_width(line, 14, 22)))
    temp = to_double(fixed_width(line, 24, 30), allow_spaces=True)
    vis = to_double(fixed_width(line, 68, 73), allow_spaces=True)
    wind = to_double(fixed_width(line, 78, 83), allow_spaces=True)
    parsed = lines.select(
        "*",
        station.alias("station"),
        date.alias("date"),
        temp.alias("mean_temperature"),
        vis.alias("mean_visibility"),
        wind.alias("mean_wind_speed"),
        *[flag_at(line, 132 + i).alias(f) for i, f in enumerate(FLAGS)],
        F.regexp_extract("file_name", WEATHER_FILE_NAME, 3).try_cast("int").alias("file_year"),
    )
    reason = (
        F.when(F.length(line) < WEATHER_LINE_LENGTH, "short_line")
        .when(F.col("station").isNull() | F.col("date").isNull() | F.col("mean_temperature").isNull()
              | F.col("mean_visibility").isNull() | F.col("mean_wind_speed").isNull(), "bad_value")
        .when((F.col("mean_temperature") == TEMPERATURE_MISSING) | (F.col("mean_visibility") == MEASURE_MISSING)
              | (F.col("mean_wind_speed") == MEASURE_MISSING), "missing_measure")
    )
    return parsed.withColumn("reason", reason)


OBSERVATION_COLUMNS = (
    "station", "date", "mean_temperature", "mean_visibility", "mean_wind_speed", *FLAGS, "file_year",
)
WEATHER_PARSED = OBSERVATION_COLUMNS + ("reason",)


def ingest_weather(lines: DataFrame) -> DataFrame:
    """Raw weather lines to typed station-day observations."""
    classified = typed_once(classify_weather_lines(weather_file_lines(lines)), WEATHER_PARSED)
    return classified.filter(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS)


def weather_rejects(lines: DataFrame) -> DataFrame:
    """Observation lines the weather ingest does not keep, with the reason."""
    classified = typed_once(classify_weather_lines(weather_file_lines(lines)), WEATHER_PARSED)
    cols = ["file_name"] + (["line_no"] if "line_no" in lines.columns else []) + ["reason"]
    return classified.filter(F.col("reason").isNotNull()).select(*cols)


def drop_missing_measurements(observations: DataFrame) -> DataFrame:
    """Drop whole observations whose temperature, visibility or wind is a sentinel."""
    return observations.filter(
        (F.col("mean_temperature") != TEMPERATURE_MISSING)
        & (F.col("mean_visibility") != MEASURE_MISSING)
        & (F.col("mean_wind_speed") != MEASURE_MISSING)
    )


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------

def parse_station_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Station list lines to (code, name, long_name).

    A line is kept when its 0-based index 10 is a space and index 7 is not:
    a call sign of up to three characters.  Names keep their padding, and
    further columns named in ``keep`` stay.
    """
    line = F.col("line")
    listed = (F.length(line) >= 11) & (F.substring(line, 11, 1) == " ") & (F.substring(line, 8, 1) != " ")
    return lines.filter(listed).select(
        to_int(fixed_width(line, 0, 6), allow_spaces=True).alias("code"),
        fixed_width(line, 7, 10).alias("name"),
        fixed_width(line, 14, 33).alias("long_name"),
        *keep,
    )


def community_dimension(names: DataFrame) -> DataFrame:
    """The community list as (community, code), nothing deduplicated."""
    return names.select(F.col("community").cast("string"), F.col("code").cast("int"))
