"""Report and dashboard jobs over the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import figures, register, routes, service
from fleetlake.operators import reports as r
from fleetlake.operators.clean import clean_chain_a
from fleetlake.plans.layers import as_timestamp, gold_a, gold_b, silver_a, silver_b
from fleetlake.session import stored_result
from fleetlake.sources.tables import bronze, read_table, stored_gold


def hourly_line_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.hourly_line_activity(silver_a(spark, tables_dir))


def vehicle_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.vehicle_daily_activity(silver_a(spark, tables_dir))


def active_vehicles_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.active_vehicles_per_line(silver_a(spark, tables_dir))


def approx_fleet_size_per_line_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.approx_fleet_size_per_line_day(silver_a(spark, tables_dir))


def mean_speed_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.mean_speed_per_period(silver_a(spark, tables_dir))


def position_heatmap(spark: SparkSession, tables_dir: str, cell: float = 0.01) -> DataFrame:
    return r.position_heatmap(silver_a(spark, tables_dir), cell)


def latest_position_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.latest_position_per_vehicle(silver_a(spark, tables_dir))


def stale_fix_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.stale_fix_summary(silver_a(spark, tables_dir))


def repeated_fix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_result(spark, "repeated_fixes", lambda: r.repeated_fix_report(silver_a(spark, tables_dir)))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = bronze(spark, tables_dir)
    return r.cleaning_funnel(b, clean_chain_a(b))


def duplicate_pings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.duplicate_pings_report(bronze(spark, tables_dir))


def chain_disagreement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.chain_disagreement_report(bronze(spark, tables_dir))


def bronze_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.table_profile(bronze(spark, tables_dir))


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.layer_row_counts({
        "bronze": bronze(spark, tables_dir),
        "silver_a": silver_a(spark, tables_dir),
        "silver_b": silver_b(spark, tables_dir),
        "gold_a": gold_a(spark, tables_dir),
        "gold_b": gold_b(spark, tables_dir),
    })


def newest_pings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return r.newest_pings(bronze(spark, tables_dir), k)


def newest_gold_rows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return r.newest_gold_rows(gold_a(spark, tables_dir), k)


def gold_report_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.gold_report_sorted(gold_a(spark, tables_dir))


def bronze_preview(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return r.preview(bronze(spark, tables_dir), n)


def pings_since_yesterday(spark: SparkSession, tables_dir: str,
                          as_of: datetime | str | None = None) -> DataFrame:
    return r.pings_since(silver_a(spark, tables_dir), as_timestamp(as_of))


def ten_minute_windows(spark: SparkSession, tables_dir: str, width_minutes: int = 10) -> DataFrame:
    return r.ten_minute_windows(bronze(spark, tables_dir), width_minutes)


def gold_lag(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    return r.gold_lag(silver_a(spark, tables_dir), stored_gold(spark, tables_dir), as_timestamp(as_of))


def line_period_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.line_period_speed_profile(silver_a(spark, tables_dir))


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.vehicle_trips(service.tracked_pings(bronze(spark, tables_dir)))


def bunched_buses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.bunched_buses(service.tracked_pings(bronze(spark, tables_dir)))


def line_service_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.line_service_gaps(bronze(spark, tables_dir))


def off_route_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.off_route_vehicles(silver_a(spark, tables_dir))


def zone_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.zone_travel_times(service.tracked_pings(bronze(spark, tables_dir)))


def fleet_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_result(spark, "fleet_register", lambda: register.fleet_register(bronze(spark, tables_dir)))


def gold_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return figures.gold_restatements(bronze(spark, tables_dir), read_table(spark, tables_dir, "bronze_files"))


def unusual_line_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return figures.unusual_line_figures(gold_a(spark, tables_dir))
