"""Readers for the stored Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake import schemas
from fleetlake.session import configure

# Tables of the telemetry lake, with the schema each is read with. Reading with a
# fixed schema keeps jobs independent of how a writer inferred types.
TABLE_DDL = {
    "gps_pings": schemas.BRONZE_TABLE_DDL,
    "feed_snapshots": schemas.FEED_SNAPSHOTS_DDL,
    "bronze_files": "file_path string, file_name string, size_bytes bigint, modified_at timestamp",
    "bronze_csv": "file_path string, content string",
    "line_metrics_prior": schemas.GOLD_A_DDL,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    configure(spark)
    reader = spark.read
    ddl = TABLE_DDL.get(name)
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(tables_dir, name))


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze pings: one row per vehicle per capture, as landed."""
    return read_table(spark, tables_dir, "gps_pings")


def feed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_snapshots")


def stored_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold line metrics an earlier run stored."""
    return read_table(spark, tables_dir, "line_metrics_prior")
