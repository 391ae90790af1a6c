"""Fixed schemas and domain constants shared by every job.

Nothing is inferred: raw inputs are read under all-text schemas and typed
explicitly, so a malformed value becomes a rejected row instead of a silently
different column type.
"""

from pyspark.sql import types as T

# Weather condition flags of a daily observation, in file order.
FLAGS = ("fog", "rain", "snow", "hail", "thunder", "tornado")

# Incident categories of the community views: the seven named primary types
# (matched exactly, case and spaces included) and the catch-all.
NAMED_TYPES = ("HOMICIDE", "ROBBERY", "BATTERY", "ASSAULT", "BURGLARY", "THEFT", "NARCOTICS")
CATEGORIES = ("homicide", "robbery", "battery", "assault", "burglary", "theft", "narcotics", "other")

# View column holding each category's count, in category order.
CATEGORY_COUNT_COLUMNS = (
    "num_homicides", "num_robberies", "num_batteries", "num_assaults",
    "num_burglaries", "num_thefts", "num_narcotics", "num_other",
)

# The eight incident types a report form offers and the label each report
# shows for it.
FORM_TYPE_LABELS = (
    ("HOMICIDE", "Homicides"),
    ("ROBBERY", "Robberies"),
    ("BATTERY", "Batteries"),
    ("ASSAULT", "Assaults"),
    ("BURGLARY", "Burglaries"),
    ("THEFT", "Thefts"),
    ("NARCOTICS", "Narcotics"),
    ("OTHER", "Other"),
)
FORM_TYPES = tuple(t for t, _ in FORM_TYPE_LABELS)

# Defaults of the reports: the year range shown, the city and its label.
REPORT_FIRST_YEAR = 2006
REPORT_LAST_YEAR = 2016
CITY = "Chicago"
STATE = "IL"
CITY_STATION_TEXT = "CHICAGO"

# Years a submitted report may state.
SUBMISSION_FIRST_YEAR = 2001
SUBMISSION_LAST_YEAR = 2016

# Missing-measure sentinels of the weather files.
TEMPERATURE_MISSING = 9999.9
MEASURE_MISSING = 999.9

# Raw incident extract: 22 text columns in the order of the CSV export.
INCIDENT_RECORD_COLUMNS = (
    "id", "case_number", "occurred_at", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year", "updated_on",
    "latitude", "longitude", "location",
)
INCIDENT_RECORD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in INCIDENT_RECORD_COLUMNS]
)

# 0-based CSV positions the incident ingest reads.
INCIDENT_POSITIONS = {
    "id": 0, "occurred_at": 2, "primary_type": 5, "description": 6,
    "community_area": 13, "latitude": 19, "longitude": 20,
}

INCIDENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("community_code", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("station", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("mean_temperature", T.DoubleType()),
        T.StructField("mean_visibility", T.DoubleType()),
        T.StructField("mean_wind_speed", T.DoubleType()),
    ]
    + [T.StructField(f, T.IntegerType()) for f in FLAGS]
    + [T.StructField("file_year", T.IntegerType())]
)

DAILY_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("mean_temperature", T.DoubleType()),
        T.StructField("mean_visibility", T.DoubleType()),
        T.StructField("mean_wind_speed", T.DoubleType()),
    ]
    + [T.StructField(f, T.IntegerType()) for f in FLAGS + ("clear",)]
)

WEATHER_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Fields of a report message, in the order they are comma-joined.
REPORT_FIELDS = (
    "month", "day", "year", "hour", "primary_type", "community", "temperature",
) + FLAGS + ("clear",)


# Stored raw tables: every column as delivered.
RAW_TABLE_SCHEMAS = {
    "incident_records": INCIDENT_RECORD_SCHEMA,
    "weather_lines": WEATHER_LINE_SCHEMA,
    "station_lines": T.StructType([T.StructField("line", T.StringType())]),
    "community_names": T.StructType([
        T.StructField("community", T.StringType()), T.StructField("code", T.IntegerType())]),
    "form_posts": T.StructType(
        [T.StructField("post_id", T.LongType()), T.StructField("posted_at", T.TimestampType())]
        + [T.StructField(c, T.StringType()) for c in (
            "month", "day", "year", "hour", "crime_type", "community", "temperature") + FLAGS]
    ),
    "report_messages": MESSAGE_SCHEMA,
    "report_requests": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampType()),
        T.StructField("community", T.StringType()), T.StructField("crime_type", T.StringType())]),
}
