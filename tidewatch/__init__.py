"""tidewatch: weekly monitoring of fish-farm sites and the weather around them, on Spark.

The package turns landed responses of a fish-health service (weekly all-site
summaries and per-site detail reports) and of a weather service (stations,
series catalogue, observations) into analysis tables, and runs the analyses
for every site at once: disease prevalence, lice thresholds, value
distributions, nearest weather stations, weekly weather alignment and
per-site regression-with-ARIMA-errors backtests.

Sub-packages:

* ``sources``   – declared schemas, readers of landed data, versioned table store
* ``functions`` – column expressions (calendars, names, time parsing, distances)
* ``operators`` – DataFrame -> DataFrame building blocks
* ``plans``     – the jobs, one function per published table
* ``streaming`` – the continuous versions of the ingest and monitoring jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
