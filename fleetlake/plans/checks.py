"""Quality check jobs over freshly built silver A and gold A, and the suite
that runs all 29 checks, stores each failing check's rows and never fails the
run on a warning."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone

from pyspark import StorageLevel

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import quality as q
from fleetlake.operators.clean import clean_chain_a
from fleetlake.operators.metrics import line_metrics
from fleetlake.plans.layers import as_timestamp, gold_a, silver_a
from fleetlake.session import read_if_stored, stored_copy, work_dir
from fleetlake.sources.tables import bronze, stored_gold, table_path

log = logging.getLogger(__name__)

SUMMARY_DDL = "check_name string, table_name string, failures bigint, status string"


def as_date(value: date | str | None):
    return F.current_date() if value is None else F.lit(value).cast("date")


def not_null_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.not_null_silver(silver_a(spark, tables_dir))


def not_null_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.not_null_gold(gold_a(spark, tables_dir))


def unique_row_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.unique_values(silver_a(spark, tables_dir), "row_hash")


def unique_gold_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys stored more than once in the stored gold table."""
    return q.unique_combination(stored_gold(spark, tables_dir), ["date_partition", "line", "period_of_day"])


def accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = silver_a(spark, tables_dir)
    return q.accepted_values(silver, line_metrics(silver))


def value_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = silver_a(spark, tables_dir)
    return q.value_ranges(silver, line_metrics(silver))


def vehicle_id_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver over bronze as its files store it, not as the readers cast it."""
    stored = spark.read.parquet(table_path(tables_dir, "gps_pings"))
    return q.vehicle_id_type(clean_chain_a(stored), spark)


def coordinate_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.coordinate_integrity(silver_a(spark, tables_dir))


def coordinate_integrity_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coordinate check on raw bronze, where it can fire."""
    return q.coordinate_integrity(bronze(spark, tables_dir))


def speed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.speed_anomalies(silver_a(spark, tables_dir))


def temporal_consistency(spark: SparkSession, tables_dir: str,
                         as_of: datetime | str | None = None) -> DataFrame:
    return q.temporal_consistency(silver_a(spark, tables_dir), as_timestamp(as_of))


def recent_data(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    return q.recent_data(silver_a(spark, tables_dir), as_timestamp(as_of))


def gold_reconciliation(spark: SparkSession, tables_dir: str,
                        test_date: date | str | None = None) -> DataFrame:
    """One day's silver groups against the stored gold table."""
    return q.gold_reconciliation(silver_a(spark, tables_dir), stored_gold(spark, tables_dir),
                                 as_date(test_date))


def gold_reconciliation_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.gold_reconciliation_strict(silver_a(spark, tables_dir), stored_gold(spark, tables_dir))


def run_check_suite(spark: SparkSession, silver: DataFrame, gold: DataFrame | Callable[[DataFrame], DataFrame],
                    as_of: datetime | None = None, failures_dir: str | None = None, totals: DataFrame | None = None) -> DataFrame:
    """Run all 29 checks on ``silver`` and ``gold``; store failing rows.

    Silver is written once as a Parquet table in the shared checkpoint
    folder, and that write already counts what its row checks find. The other
    checks and the stored failure tables read the copy, so the deduplication
    runs once. ``gold`` is a table, or the function that derives it from silver,
    which is then applied to the copy; a small aggregate, it is only persisted.
    ``totals``: silver's group totals, if ``silver`` is just a part of the table. Each
    failing check's rows go to ``<failures_dir>/<table>_<check>`` (replaced on
    every run, emptied when the check passes), written by concurrent jobs; a failure is logged as a warning
    and never raises.
    """
    as_of = as_of or datetime.now(timezone.utc)
    when = F.lit(as_of).cast("timestamp")
    counted = Observation()
    with stored_copy(silver.observe(counted, *q.silver_row_counts(when)), "checked_silver") as silver:
        gold = (gold(silver) if callable(gold) else gold).persist(StorageLevel.MEMORY_AND_DISK)
        summary = q.check_summary(silver, gold, when, spark, counted.get, totals).select(
            "check_name", "table_name", "failures", "status")
        rows = summary.collect()  # one row per check: 29 rows
        failures_dir = failures_dir or work_dir(spark, "check_failures")
        failing = [r for r in rows if r.failures]
        for r in failing:
            log.warning("check %s on %s: %d failures", r.check_name, r.table_name, r.failures)

        def store(r):
            (q.violations(r.check_name, r.table_name, silver, gold, when, spark, totals)
             .write.mode("overwrite").parquet(f"{failures_dir}/{r.table_name}_{r.check_name}"))

        if failing:
            with ThreadPoolExecutor(max_workers=min(8, len(failing))) as pool:
                list(pool.map(store, failing))
        for r in rows:
            path = f"{failures_dir}/{r.table_name}_{r.check_name}"
            if not r.failures and (old := read_if_stored(spark.read, path)) is not None:
                spark.createDataFrame([], old.schema).write.mode("overwrite").parquet(path)
    gold.unpersist()
    return spark.createDataFrame([tuple(r) for r in rows], SUMMARY_DDL)


def quality_check_suite(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None,
                        failures_dir: str | None = None) -> DataFrame:
    """All 29 checks on silver A and gold A freshly built from bronze."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    return run_check_suite(spark, silver_a(spark, tables_dir), line_metrics, as_of, failures_dir)


def check_suite_chain_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality checks on silver B and gold B built from bronze; warn only."""
    from fleetlake.operators.clean import enrich_chain_b
    from fleetlake.operators.metrics import line_summary
    with stored_copy(enrich_chain_b(bronze(spark, tables_dir)), "checked_silver_b") as silver:
        rows = q.chain_b_check_summary(silver, line_summary(silver)).collect()  # one row per check
    for r in rows:
        if r.failures:
            log.warning("chain B check %s on %s: %d failures", r.check_name, r.table_name, r.failures)
    return spark.createDataFrame([tuple(r) for r in rows], SUMMARY_DDL)
