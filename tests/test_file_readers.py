"""The raw-file readers give the same ingest as the stored tables, on the
real dirty text: quotes, commas, newlines and non-ASCII letters in fields,
headers per file, gzipped files."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from rowcompare import rows_of
from citywx.operators import ingest
from citywx.sources import files
from citywx.sources.tables import read_table


def test_incident_csv_round_trip(spark, sf001, tmp_path):
    table = read_table(spark, sf001, "incident_records")
    path = str(tmp_path / "incidents_csv")
    files.write_incident_csv(table.repartition(4), path)
    from_csv = files.read_incident_csv(spark, path)
    assert from_csv.count() == table.count()
    assert rows_of(ingest.ingest_incidents(from_csv)) == rows_of(ingest.ingest_incidents(table))
    classified_csv = ingest.classify_incidents(ingest.incident_fields(from_csv))
    classified_tab = ingest.classify_incidents(ingest.incident_fields(table))
    assert rows_of(ingest.incident_rejects(classified_csv)) == rows_of(ingest.incident_rejects(classified_tab))


def test_weather_files_round_trip(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "weather_lines")
    folder = tmp_path / "weather"
    folder.mkdir()
    by_file: dict[str, list[tuple[int, str]]] = {}
    for r in lines.select("file_name", "line_no", "line").collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        body = "\n".join(line for _, line in sorted(rows)) + "\n"
        if name.endswith(".gz"):
            with gzip.open(os.path.join(folder, name), "wt") as f:
                f.write(body)
        else:
            (folder / name).write_text(body)
    from_files = files.read_weather_files(spark, str(folder))
    assert rows_of(ingest.ingest_weather(from_files)) == rows_of(ingest.ingest_weather(lines))
    rejects_files = ingest.weather_rejects(from_files).groupBy("reason").count()
    rejects_table = ingest.weather_rejects(lines).groupBy("reason").count()
    assert rows_of(rejects_files) == rows_of(rejects_table)


def test_station_and_community_files(spark, sf001, tmp_path):
    stations = read_table(spark, sf001, "station_lines")
    st_path = tmp_path / "station_list.txt"
    st_path.write_text("\n".join(r["line"] for r in stations.collect()) + "\n")
    from_file = ingest.parse_station_lines(files.read_station_lines(spark, str(st_path)))
    assert rows_of(from_file) == rows_of(ingest.parse_station_lines(stations))

    names = read_table(spark, sf001, "community_names")
    cm_path = tmp_path / "communities.csv"
    body = "community,code\n" + "".join(f'"{r["community"]}",{r["code"]}\n' for r in names.collect())
    cm_path.write_text(body)
    from_csv = ingest.community_dimension(files.read_communities(spark, str(cm_path)))
    assert rows_of(from_csv) == rows_of(ingest.community_dimension(names))
    assert from_csv.filter(F.col("community").endswith(" ")).count() == names.filter(
        F.col("community").endswith(" ")).count()
