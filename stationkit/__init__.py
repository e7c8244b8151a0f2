"""stationkit: weather-station analytics on Apache Spark.

Every operator is a lazy DataFrame-to-DataFrame function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans partial aggregation. Package layout:

- ``sources``    readers for the reading tables, the raw station file, region
                 lists and raw delivered reading files; report and table sinks.
- ``functions``  column expressions: calendar keys, great-circle distance,
                 kernel gaps and Gaussian weights, line validation.
- ``operators``  filters, joins, aggregates, data-quality checks, kernel
                 regression and approximate statistics.
- ``plans``      complete jobs that read a data folder and return a result.
- ``streaming``  incremental versions of the reports over Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
