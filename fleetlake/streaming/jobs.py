"""Streaming jobs over landed files: each starts its query on the files
under a landing path, runs until the input is drained (``availableNow``),
and returns the stored result. Run again with the same ``root`` to resume:
the checkpoint and the stored state carry over, so nothing is lost or doubled.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schemas import BRONZE_TABLE_DDL, FEED_SNAPSHOTS_DDL, PINGS_DDL, SILVER_B_COLUMNS
from fleetlake.streaming import batches, captures, fleet, gold, ingest, windows
from fleetlake.streaming.common import file_stream, run_until_idle

SILVER_B_DDL = (
    "timestamp timestamp, vehicle_id string, line string, latitude double, longitude double, "
    "speed_kmh double, gps_timestamp bigint, placa string, sentido string, trajeto string, "
    "speed_category string, period_of_day string, record_hash string, processed_at timestamp"
)


def _snapshots(spark, landing, per_trigger):
    return file_stream(spark, landing, FEED_SNAPSHOTS_DDL, max_files_per_trigger=per_trigger)


def _pings(spark, landing, per_trigger):
    return file_stream(spark, landing, BRONZE_TABLE_DDL, max_files_per_trigger=per_trigger)


def stream_ingest_feed_snapshots(spark: SparkSession, landing: str, root: str,
                                 files_per_trigger: int = 1) -> DataFrame:
    run_until_idle(ingest.start_snapshot_ingest(_snapshots(spark, landing, files_per_trigger),
                                                f"{root}/bronze", f"{root}/checkpoint"))
    return spark.read.schema(PINGS_DDL).parquet(f"{root}/bronze")


def stream_enrich_chain_b(spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    run_until_idle(ingest.start_enrich_chain_b(_pings(spark, landing, files_per_trigger),
                                               f"{root}/silver_b", f"{root}/checkpoint"))
    return spark.read.schema(SILVER_B_DDL).parquet(f"{root}/silver_b").select(*SILVER_B_COLUMNS)


def stream_ten_minute_windows(spark: SparkSession, landing: str, root: str,
                              files_per_trigger: int = 1) -> DataFrame:
    run_until_idle(windows.start_ten_minute_windows(_pings(spark, landing, files_per_trigger),
                                                    f"{root}/windows", f"{root}/checkpoint"))
    return windows.current_windows(spark, f"{root}/windows")


def stream_batch_captures(spark: SparkSession, landing: str, root: str, n: int = 10,
                          files_per_trigger: int = 1) -> DataFrame:
    run_until_idle(batches.start_batch_captures(_snapshots(spark, landing, files_per_trigger), f"{root}/state",
                                                 f"{root}/checkpoint", f"{root}/landing", n))
    return batches.stream_batches_result(spark, f"{root}/state", n)


def stream_capture_buffer_status(spark: SparkSession, landing: str, root: str, n: int = 10,
                                 as_of: datetime | None = None, files_per_trigger: int = 1) -> DataFrame:
    """Run (or resume) the batching stream, then report each feed's last batch
    from the stream's state."""
    run_until_idle(batches.start_batch_captures(_snapshots(spark, landing, files_per_trigger), f"{root}/state",
                                                 f"{root}/checkpoint", f"{root}/landing", n))
    from pyspark.sql import functions as F
    when = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return batches.stream_buffer_status(spark, f"{root}/checkpoint", when, n)


def stream_feed_gaps(spark: SparkSession, landing: str, root: str, threshold_seconds: int = 300,
                     files_per_trigger: int = 1) -> DataFrame:
    run_until_idle(captures.start_feed_gaps(_snapshots(spark, landing, files_per_trigger), f"{root}/state",
                                            f"{root}/checkpoint", threshold_seconds))
    return captures.current_gaps(spark, f"{root}/state")


def stream_refresh_gold(spark: SparkSession, landing: str, root: str, as_of: datetime | None = None,
                        files_per_trigger: int = 1) -> DataFrame:
    run_until_idle(gold.start_refresh_gold(_pings(spark, landing, files_per_trigger), root,
                                           f"{root}/checkpoint", as_of))
    return gold.stored_line_metrics(spark, root)


def stream_row_checks(spark: SparkSession, landing: str, root: str, as_of: datetime | None = None,
                      files_per_trigger: int = 1) -> DataFrame:
    as_of = as_of or datetime.now(timezone.utc)
    run_until_idle(gold.start_row_checks(_pings(spark, landing, files_per_trigger), root,
                                         f"{root}/checkpoint", as_of))
    return gold.row_check_counts(spark, root, as_of)


def continuous_fleet_refresh(spark: SparkSession, landing: str, root: str, n: int = 10, as_of: datetime | None = None,
                             files_per_trigger: int = 1) -> DataFrame:
    """From responses to gold in one stream; returns gold B over all landed batches."""
    run_until_idle(fleet.start_fleet_refresh(_snapshots(spark, landing, files_per_trigger), root,
                                             f"{root}/checkpoint", n, as_of))
    return fleet.landed_line_summary(spark, root)
