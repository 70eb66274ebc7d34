"""fleetlake: fleet GPS telemetry on Spark.

Raw feed responses and landed CSV batch files become bronze pings, two
cleaning chains turn bronze into silver (A: deduplicated, inside the city box;
B: world-valid, line assigned), and silver is aggregated into gold line
metrics. A suite of data quality checks, ingest reports and dashboard feeds
run over the same layers, in batch or as Structured Streaming queries.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
``pyspark.sql.functions``; the jobs in :mod:`fleetlake.plans` wire them to
Parquet tables by path.
"""

__version__ = "0.1.0"
