"""citywx: city incident and daily weather analytics on Spark.

The package ingests raw incident extracts and fixed-width daily weather files,
joins incidents to communities and to the day's city weather, publishes
aggregate views (per community and year, per incident type, per type and
year, and the city's weather baseline), keeps those views current from a
stream of submitted reports, and answers trend and weather-comparison reports.

Everything is expressed as DataFrame transformations so that Catalyst plans
the joins and aggregations; only the binary archive codec runs Python inside
tasks.
"""

__version__ = "0.1.0"
