"""The raw input tables of one data folder and what every job derives from them.

``CityData`` names each raw table once and builds the derived DataFrames
lazily.  The daily weather is staged (written and read back) the first time
it is needed: it is small, feeds many jobs and is broadcast to the incident
side, so its size is checked on stored data instead of a recomputed plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citywx.operators import enrich, ingest
from citywx.session import new_run_folder
from citywx.sources import files
from citywx.sources.store import stage
from citywx.sources.tables import read_table


class CityData:
    """Raw tables of ``data_dir`` and the standard derived tables."""

    def __init__(self, spark: SparkSession, data_dir: str, run_folder: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._run_folder = run_folder
        self._staged: dict[str, DataFrame] = {}

    @property
    def run_folder(self) -> str:
        if self._run_folder is None:
            self._run_folder = new_run_folder(self.spark, "jobs")
        return self._run_folder

    def stage(self, name: str, build) -> DataFrame:
        """Write ``build()`` once per run folder under ``name`` and return it read back."""
        if name not in self._staged:
            self._staged[name] = stage(build(), self.run_folder, name)
        return self._staged[name]

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # Typed inputs -----------------------------------------------------------

    def incidents(self, extra: tuple[str, ...] = ()) -> DataFrame:
        """Ingested incidents (every kept row, repeats included).

        Parsed from the raw extract, or read from the staged copy once
        ``stage_incidents`` has run and no extra raw fields are asked for.
        """
        if not extra and "incidents" in self._staged:
            return self._staged["incidents"]
        return ingest.ingest_incidents(self.raw("incident_records"), extra)

    def stage_incidents(self) -> DataFrame:
        """Parse the extract once and keep the typed incidents for this run;
        worth it when a job derives several results from the incidents."""
        return self.stage("incidents", lambda: ingest.ingest_incidents(self.raw("incident_records")))

    def classified_incidents(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return ingest.classify_incidents(ingest.incident_fields(self.raw("incident_records"), extra))

    def observations(self) -> DataFrame:
        return ingest.ingest_weather(self.raw("weather_lines"))

    def stations(self) -> DataFrame:
        return ingest.parse_station_lines(self.raw("station_lines"))

    def communities(self) -> DataFrame:
        return ingest.community_dimension(self.raw("community_names"))

    # Derived tables ---------------------------------------------------------

    @property
    def daily_weather(self) -> DataFrame:
        """Daily city weather, staged in the run folder."""
        return self.stage("daily_weather", lambda: enrich.build_daily_weather(self.observations(), self.stations()))

    def incident_categories(self) -> DataFrame:
        return enrich.incident_categories(self.incidents(), self.communities())

    def incident_weather(self) -> DataFrame:
        return enrich.incident_weather(self.incidents(), self.daily_weather)


class DeliveredFiles(CityData):
    """The same inputs as files in the form they are delivered in."""

    def __init__(self, spark: SparkSession, incidents: str, weather: str, stations: str, communities: str,
                 run_folder: str | None = None):
        super().__init__(spark, weather, run_folder)
        self._readers = {
            "incident_records": (files.read_incident_csv, incidents),
            "weather_lines": (files.read_weather_files, weather),
            "station_lines": (files.read_station_lines, stations),
            "community_names": (files.read_communities, communities),
        }

    def raw(self, name: str) -> DataFrame:
        read, path = self._readers[name]
        return read(self.spark, path)
