"""Stored gold tables: full rebuilds, incremental refresh by day and
backfills of a date range."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.clean import clean_chain_a
from fleetlake.operators.metrics import line_metrics
from fleetlake.plans import catalog
from fleetlake.plans.layers import as_timestamp, gold_a, gold_b
from fleetlake.plans.sinks import write_gold_line_metrics
from fleetlake.schemas import GOLD_A_COLUMNS, GOLD_A_DDL
from fleetlake.session import stored_copy, work_dir
from fleetlake.sources.tables import bronze


def line_metrics_gold(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      processed_at: datetime | str | None = None) -> DataFrame:
    """Rebuild gold A from bronze into a day-partitioned, documented table."""
    return catalog.store_line_metrics(spark, gold_a(spark, tables_dir, processed_at),
                                      output_dir or work_dir(spark, "gold_line_metrics"))


def line_summary_gold(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      processed_at: datetime | str | None = None) -> DataFrame:
    """Rebuild gold B from bronze, replacing the stored table whole."""
    return catalog.store_line_summary(spark, gold_b(spark, tables_dir, processed_at),
                                      output_dir or work_dir(spark, "gold_line_summary"))


def read_stored_line_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GOLD_A_DDL).parquet(path).select(*GOLD_A_COLUMNS)


def refresh_line_metrics(spark: SparkSession, bronze_pings: DataFrame, store_path: str,
                         processed_at: datetime | str | None = None) -> DataFrame:
    """Recompute every capture date present in ``bronze_pings`` and overwrite
    just those day partitions of the stored gold A table at ``store_path``.

    Silver A deduplicates within (vehicle, capture time), so each day's gold
    depends on that day's pings only; the recomputed days therefore equal a
    full rebuild, and days the pings do not touch keep their files unchanged.
    """
    fresh = line_metrics(clean_chain_a(bronze_pings), as_timestamp(processed_at))
    write_gold_line_metrics(fresh, store_path, dynamic=True)
    return read_stored_line_metrics(spark, store_path)


def capture_day_bounds(first_date: date, last_date: date):
    """[first 00:00, last + 1 day 00:00) as timestamps, for scan-level pruning."""
    lo = datetime.combine(first_date, datetime.min.time())
    hi = datetime.combine(last_date + timedelta(days=1), datetime.min.time())
    return F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")


def latest_capture_date(spark: SparkSession, tables_dir: str) -> date | None:
    return bronze(spark, tables_dir).agg(F.to_date(F.max("capture_timestamp"))).collect()[0][0]


def gold_for_date_range(spark: SparkSession, tables_dir: str, first_date: date | str | None = None,
                        last_date: date | str | None = None, store_path: str | None = None,
                        processed_at: datetime | str | None = None) -> DataFrame:
    """Backfill gold A for capture dates in [first_date, last_date] only.

    The range becomes a capture-time filter below the deduplication, so it
    reaches the Parquet scan and other days' row groups are skipped. Only the
    range's day partitions of the store are overwritten; those of days without
    valid pings become empty. Defaults: the week ending on the newest capture date.
    """
    if isinstance(first_date, str):
        first_date = date.fromisoformat(first_date)
    if isinstance(last_date, str):
        last_date = date.fromisoformat(last_date)
    if last_date is None:
        last_date = latest_capture_date(spark, tables_dir)
    if first_date is None and last_date is not None:
        first_date = last_date - timedelta(days=6)
    store = store_path or work_dir(spark, "gold_line_metrics")
    if last_date is None or first_date > last_date:
        return line_metrics(clean_chain_a(bronze(spark, tables_dir).limit(0)))
    lo, hi = capture_day_bounds(first_date, last_date)
    pings = bronze(spark, tables_dir).where((F.col("capture_timestamp") >= lo) & (F.col("capture_timestamp") < hi))
    in_range = F.col("date_partition").between(F.lit(first_date), F.lit(last_date))
    with stored_copy(line_metrics(clean_chain_a(pings), as_timestamp(processed_at)), "gold_range") as fresh:
        write_gold_line_metrics(fresh, store, dynamic=True)
        stored_days = read_stored_line_metrics(spark, store).where(in_range).select("date_partition").distinct()
        for day, in stored_days.join(fresh, "date_partition", "left_anti").collect():
            fresh.select(*GOLD_A_COLUMNS).drop("date_partition").limit(0).write.mode("overwrite").parquet(
                f"{store}/date_partition={day}")
    return read_stored_line_metrics(spark, store).where(in_range)


# The default backfill (the week ending on the newest capture date) in DuckDB
# SQL, given gold A's SQL as ``gold``.
LAST_WEEK_FILTER_SQL = """
SELECT * FROM gold
WHERE date_partition BETWEEN (SELECT CAST(max(capture_timestamp) AS DATE) - 6 FROM gps_pings)
                         AND (SELECT CAST(max(capture_timestamp) AS DATE) FROM gps_pings)
"""
