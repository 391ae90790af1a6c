"""Report queries over the current views.

A report is a small ordered DataFrame: a filtered read of a view joined to a
fixed year range, or a type row stacked on the city baseline row.  Many
requests are answered together by joining the request log to the views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.functions.categories import count_column_of_form_type, form_type_label
from citywx.functions.text import percent_text, two_decimals
from citywx.schemas import (
    CATEGORY_COUNT_COLUMNS, CITY, FORM_TYPE_LABELS, FORM_TYPES, REPORT_FIRST_YEAR, REPORT_LAST_YEAR,
)

REPORT_YEARS = (REPORT_FIRST_YEAR, REPORT_LAST_YEAR)


def year_spine(spark: SparkSession, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """One row per year of the inclusive range."""
    return spark.range(years[0], years[1] + 1).select(F.col("id").cast("int").alias("year"))


def community_report(view: DataFrame, community: str,
                     years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Category counts of one community for every year of the range,
    zero-filled, in ascending year order; crime_count is not shown."""
    rows = view.filter(F.col("community") == F.lit(community)).select("year", *CATEGORY_COUNT_COLUMNS)
    return (
        year_spine(view.sparkSession, years)
        .join(rows, "year", "left")
        .select("year", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in CATEGORY_COUNT_COLUMNS])
        .orderBy("year")
    )


def community_type_report(view: DataFrame, community: str, form_type: str,
                          years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """One category's count for one community per year; ValueError for a
    type that is not one of the eight form types."""
    column = count_column_of_form_type(form_type)
    rows = view.filter(F.col("community") == F.lit(community)).select("year", F.col(column).alias("count"))
    return (
        year_spine(view.sparkSession, years)
        .join(rows, "year", "left")
        .select("year", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
        .orderBy("year")
    )


def _shares(df: DataFrame, label, mean_col: str, count_col: str, row: int) -> DataFrame:
    return df.select(
        F.lit(row).alias("row"),
        label.alias("label"),
        two_decimals(F.col(mean_col)).alias("mean_temp"),
        *[percent_text(F.try_divide(F.col(f), F.col(count_col)) * 100).alias(f"pct_{f}")
          for f in ("clear", "rain", "snow", "fog")],
    )


def type_weather_report(type_view: DataFrame, baseline: DataFrame, form_type: str,
                        city: str = CITY) -> DataFrame:
    """Weather on the days of one type's incidents next to the city average.

    Row 1 ('<Label> Weather') divides by the type's incidents, row 2
    ('<City> Average') by the baseline's days; values are two-decimal text.
    Without a type row only row 2 is returned.
    """
    labels = dict(FORM_TYPE_LABELS)
    if form_type not in labels:
        raise ValueError(f"not a report type: {form_type!r}")
    type_row = _shares(type_view.filter(F.col("primary_type") == F.lit(form_type)),
                       F.lit(f"{labels[form_type]} Weather"), "mean_temp", "count", 1)
    city_row = _shares(baseline, F.lit(f"{city} Average"), "mean_temperature", "count", 2)
    return type_row.unionByName(city_row).orderBy("row")


def report(views: dict[str, DataFrame], community: str | None = None,
           form_type: str | None = None, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Choose the report a request asks for.

    ``views`` holds 'community_year', 'type_weather' and 'city_baseline'.
    A community alone (or with type 'all') gives the community report, a
    community and a form type the one-category report, a form type alone
    the weather comparison.  Anything else is an invalid request.
    """
    if _is_given(community) and (not _is_given(form_type) or form_type == "all"):
        return community_report(views["community_year"], community, years)
    if _is_given(community) and form_type in FORM_TYPES:
        return community_type_report(views["community_year"], community, form_type, years)
    if not _is_given(community) and form_type in FORM_TYPES:
        return type_weather_report(views["type_weather"], views["city_baseline"], form_type)
    raise ValueError(f"invalid report request: community={community!r}, type={form_type!r}")


def _is_given(value: str | None) -> bool:
    return value is not None and value != "empty"


def _given(c):
    return c.isNotNull() & (c != "empty")


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add ``kind`` to each request: community, community_type, type_weather or error."""
    community, ctype = F.col("community"), F.col("crime_type")
    is_form_type = ctype.isin(*FORM_TYPES)
    kind = (
        F.when(_given(community) & (~_given(ctype) | (ctype == "all")), "community")
        .when(_given(community) & is_form_type, "community_type")
        .when(~_given(community) & is_form_type, "type_weather")
        .otherwise("error")
    )
    return requests.withColumn("kind", kind)


def request_report_rows(requests: DataFrame, community_view: DataFrame, type_view: DataFrame,
                        baseline: DataFrame, years: tuple[int, int] = REPORT_YEARS,
                        city: str = CITY) -> DataFrame:
    """The report rows of every valid request, keyed by request_id and row.

    Community requests are expanded to their years and joined to the
    community view on (community, year); weather requests join the type
    view on the type, plus the baseline row.  Columns common to all kinds:
    request_id, kind, row, year, value (the category count or None),
    label and the formatted weather fields.
    """
    classified = classify_requests(requests)
    cv = community_view.select("community", "year", *CATEGORY_COUNT_COLUMNS)

    community_rows = (
        classified.filter(F.col("kind").isin("community", "community_type"))
        .select("request_id", "kind", "community", "crime_type",
                F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year"))
        .join(cv, ["community", "year"], "left")
    )
    type_to_column = F.create_map(*[x for t, c in zip(FORM_TYPES, CATEGORY_COUNT_COLUMNS)
                                    for x in (F.lit(t), F.lit(c))])
    counts = F.map_from_arrays(F.array(*[F.lit(c) for c in CATEGORY_COUNT_COLUMNS]),
                               F.array(*[F.coalesce(F.col(c), F.lit(0)).cast("long") for c in CATEGORY_COUNT_COLUMNS]))
    community_rows = community_rows.select(
        "request_id", "kind", (F.col("year") - years[0] + 1).alias("row"), "year",
        F.when(F.col("kind") == "community_type",
               F.element_at(counts, F.element_at(type_to_column, F.col("crime_type")))).alias("value"),
        F.when(F.col("kind") == "community", counts).alias("counts"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("string").alias("mean_temp"),
        *[F.lit(None).cast("string").alias(f"pct_{f}") for f in ("clear", "rain", "snow", "fog")],
    )

    weather_requests = classified.filter(F.col("kind") == "type_weather").select("request_id", "kind", "crime_type")
    tv = type_view.select("primary_type", "count", "mean_temp", "clear", "rain", "snow", "fog")
    type_rows = weather_requests.join(tv, weather_requests["crime_type"] == tv["primary_type"], "inner").select(
        "request_id", "kind", F.lit(1).alias("row"),
        F.concat(form_type_label(F.col("crime_type")), F.lit(" Weather")).alias("label"),
        two_decimals(F.col("mean_temp")).alias("mean_temp"),
        *[percent_text(F.try_divide(F.col(f), F.col("count")) * 100).alias(f"pct_{f}")
          for f in ("clear", "rain", "snow", "fog")],
    )
    base = baseline.select("city", "mean_temperature", "count", "clear", "rain", "snow", "fog")
    city_rows = weather_requests.withColumn("city", F.lit(city)).join(base, "city", "inner").select(
        "request_id", "kind", F.lit(2).alias("row"),
        F.lit(f"{city} Average").alias("label"),
        two_decimals(F.col("mean_temperature")).alias("mean_temp"),
        *[percent_text(F.try_divide(F.col(f), F.col("count")) * 100).alias(f"pct_{f}")
          for f in ("clear", "rain", "snow", "fog")],
    )
    weather_rows = type_rows.unionByName(city_rows).select(
        "request_id", "kind", "row", F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("long").alias("value"),
        F.lit(None).cast(community_rows.schema["counts"].dataType).alias("counts"),
        "label", "mean_temp", *[f"pct_{f}" for f in ("clear", "rain", "snow", "fog")],
    )
    return community_rows.unionByName(weather_rows)


def answer_requests(requests: DataFrame, community_view: DataFrame, type_view: DataFrame,
                    baseline: DataFrame, years: tuple[int, int] = REPORT_YEARS,
                    report_rows: DataFrame | None = None) -> DataFrame:
    """One row per request: request_id, kind and the number of report rows
    it returned (0 for an invalid request, reported as kind 'error').

    ``report_rows`` are the rows already produced for the requests (for
    example as stored for delivery); they are built here when not given.
    """
    rows = report_rows if report_rows is not None else request_report_rows(
        requests, community_view, type_view, baseline, years)
    per_request = rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        classify_requests(requests).select("request_id", "kind")
        .join(per_request, "request_id", "left")
        .select("request_id", "kind", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    )
