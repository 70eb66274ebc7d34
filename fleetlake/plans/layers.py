"""Layer builders over stored tables: bronze -> silver A/B -> gold A/B.

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.clean import clean_chain_a, enrich_chain_b
from fleetlake.operators.metrics import band_shares_of_observations, line_metrics, line_summary
from fleetlake.sources.tables import bronze


def as_timestamp(value: datetime | str | None) -> Column:
    """A run-time parameter as a timestamp literal; None means the query's start time."""
    if value is None:
        return F.current_timestamp()
    return F.lit(value).cast("timestamp")


def silver_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_chain_a(bronze(spark, tables_dir))


def silver_b(spark: SparkSession, tables_dir: str, processed_at: datetime | str | None = None) -> DataFrame:
    return enrich_chain_b(bronze(spark, tables_dir), as_timestamp(processed_at))


def gold_a(spark: SparkSession, tables_dir: str, processed_at: datetime | str | None = None) -> DataFrame:
    return line_metrics(silver_a(spark, tables_dir), as_timestamp(processed_at))


def gold_b(spark: SparkSession, tables_dir: str, processed_at: datetime | str | None = None) -> DataFrame:
    return line_summary(silver_b(spark, tables_dir), as_timestamp(processed_at))


def band_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed band shares of observations per day, line and period."""
    return band_shares_of_observations(silver_a(spark, tables_dir))
