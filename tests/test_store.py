"""Published views, lookups and the full refresh."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowcompare import rows_of
from citywx.plans.refresh import current_views, refresh_all_views
from citywx.sources import store
from citywx.sources.tables import read_table
from citywx.streaming import report_stream


def test_publish_replaces_for_readers(spark, tmp_path):
    root = str(tmp_path)
    store.publish_view(spark.createDataFrame([("A", 1)], "k string, v int"), root, "t", ["k"])
    store.publish_view(spark.createDataFrame([("B", 2), ("A", 3)], "k string, v int"), root, "t", ["k"])
    view = store.read_view(spark, root, "t")
    assert rows_of(view) == [("A", 3), ("B", 2)]
    assert rows_of(store.lookup(view, ["v"], k="B")) == [("B", 2)]


def test_refresh_twice_is_identical_and_keeps_increments(spark, sf001, tmp_path):
    root = str(tmp_path / "warehouse")
    batch = read_table(spark, sf001, "report_messages").limit(40).select("partition", "offset", "value", "timestamp")
    report_stream.IncrementWriter(root)(batch, 0)
    first = {r["view"]: r["rows"] for r in refresh_all_views(spark, sf001, root).collect()}
    views_1 = {k: rows_of(v) for k, v in current_views(spark, root).items()}
    second = {r["view"]: r["rows"] for r in refresh_all_views(spark, sf001, root).collect()}
    views_2 = {k: rows_of(v) for k, v in current_views(spark, root).items()}
    assert first == second and views_1 == views_2
    assert set(first) == {"community_year", "type_weather", "type_year", "community_year_counts", "city_baseline"}
    assert report_stream.read_increments(spark, root, "type_weather").count() > 0
    refresh_all_views(spark, sf001, root, reset_stream_increments=True)
    assert report_stream.read_increments(spark, root, "type_weather").count() == 0
    cy = current_views(spark, root)["community_year"]
    counts = current_views(spark, root)["community_year_counts"]
    assert rows_of(cy.select("community", "year", F.col("crime_count"))) == rows_of(counts)


def test_refresh_and_stream_together_give_the_current_views(spark, sf001, tmp_path):
    from citywx.plans import catalog
    from citywx.plans.refresh import views_with_increments
    from citywx.schemas import MESSAGE_SCHEMA
    from citywx.operators import reports

    root = str(tmp_path / "deployment")
    refresh_all_views(spark, sf001, root)
    source = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{sf001}/report_messages.parque[t]")
    report_stream.run_report_stream(source, root, str(tmp_path / "checkpoint"))
    seen = views_with_increments(spark, root)
    assert rows_of(seen["community_year"]) == rows_of(catalog.current_community_year(spark, sf001))
    assert rows_of(seen["type_weather"]) == rows_of(catalog.current_type_weather(spark, sf001))
    report = reports.report(seen, community="NORTH POINT GATE")
    assert rows_of(report) == rows_of(catalog.community_report(spark, sf001))
