"""The two cleaning chains: bronze pings to silver.

Chain A keeps complete pings inside the city box and one ping per vehicle and
capture (the newest fix). Chain B keeps world-valid pings with an assigned line
and keeps duplicates. Both are narrow transformations except chain A's
deduplication, a top-1 per (vehicle_id, capture_timestamp) that Spark runs as
a partial ``WindowGroupLimit`` before the shuffle and a final one after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.telemetry import (
    CITY_BOX, PERIODS_B, WORLD_BOX, Box, nan_to_null, period_of_day, record_hash, row_hash,
    speed_band_a, speed_band_b,
)

SILVER_A_KEY = ["vehicle_id", "capture_timestamp"]


def chain_a_valid(box: Box = CITY_BOX, lat: str = "latitude", lon: str = "longitude",
                  vehicle_id: str = "vehicle_id") -> Column:
    """Chain A's row filter: id and position present, position inside ``box``."""
    return (F.col(vehicle_id).isNotNull() & F.col(lat).isNotNull() & F.col(lon).isNotNull()
            & box.contains(lat, lon))


def chain_b_valid(box: Box = WORLD_BOX, lat: str = "latitude", lon: str = "longitude",
                  line: str = "line") -> Column:
    """Chain B's row filter: a world-valid position and a line other than '0'."""
    return box.contains(lat, lon) & F.col(line).isNotNull() & (F.col(line) != "0")


def newest_fix_order() -> list[Column]:
    """Which duplicate of a (vehicle, capture) chain A keeps: the newest fix, NULL
    last, then the smallest raw record text."""
    return [F.col("timestamp_gps").desc_nulls_last(), F.col("raw_data").asc_nulls_last()]


def keep_newest_fix(valid: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row ``newest_fix_order`` ranks first."""
    key = key or SILVER_A_KEY
    w = Window.partitionBy(*key).orderBy(*newest_fix_order())
    return valid.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def derive_silver_a(deduped: DataFrame) -> DataFrame:
    """Project deduplicated bronze rows to silver A's columns."""
    ts = F.col("capture_timestamp")
    speed = nan_to_null("speed")
    return deduped.select(
        "vehicle_id",
        "line",
        ts.alias("capture_timestamp"),
        F.timestamp_millis("timestamp_gps").alias("gps_timestamp"),
        "latitude",
        "longitude",
        speed.alias("speed_kmh"),
        F.to_date(ts).alias("capture_date"),
        F.hour(ts).cast("long").alias("capture_hour"),
        F.dayofweek(ts).cast("long").alias("day_of_week"),
        F.lit(True).alias("is_valid_location"),
        speed_band_a(speed).alias("speed_category"),
        period_of_day(ts).alias("period_of_day"),
        "raw_data",
        row_hash(ts, "vehicle_id", "latitude", "longitude").alias("row_hash"),
    )


def clean_chain_a(bronze: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Silver A: bronze -> valid rows -> newest fix per (vehicle, capture) -> derived columns.

    Dates are derived after the deduplication so that a filter on capture time
    or date from a caller stays below the window and reaches the scan.
    """
    valid = bronze.where(chain_a_valid(box))
    return derive_silver_a(keep_newest_fix(valid))


def enrich_chain_b(bronze: DataFrame, processed_at: Column | None = None,
                   box: Box = WORLD_BOX, time_col: str = "capture_timestamp",
                   gps_col: str = "timestamp_gps") -> DataFrame:
    """Silver B: world-valid rows with a line, labelled; duplicates kept.

    A narrow projection with no shuffle, so the same function runs on a stream.
    ``time_col``/``gps_col`` let it read bronze as source B names the columns.
    """
    processed_at = processed_at if processed_at is not None else F.current_timestamp()
    ts = F.col(time_col)
    return bronze.where(chain_b_valid(box)).select(
        ts.alias("timestamp"),
        "vehicle_id",
        "line",
        "latitude",
        "longitude",
        F.col("speed").alias("speed_kmh"),
        F.col(gps_col).alias("gps_timestamp"),
        "placa",
        "sentido",
        "trajeto",
        speed_band_b("speed").alias("speed_category"),
        period_of_day(ts, PERIODS_B).alias("period_of_day"),
        record_hash("vehicle_id", ts).alias("record_hash"),
        processed_at.alias("processed_at"),
    )


# Silver A stated in DuckDB SQL over a ``gps_pings`` view, to test the DataFrame
# version against (session zone UTC). The timestamp text of the hash drops
# trailing zeros of the fraction, as Spark prints it.
SILVER_A_SQL = r"""
WITH valid AS (
  SELECT * FROM gps_pings
  WHERE vehicle_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND latitude BETWEEN -23.0 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, capture_timestamp
                               ORDER BY timestamp_gps DESC NULLS LAST, raw_data ASC NULLS LAST) AS rn
  FROM valid
), kept AS (
  SELECT *, CASE WHEN isnan(speed) THEN NULL ELSE speed END AS spd FROM ranked WHERE rn = 1
)
SELECT vehicle_id, line, capture_timestamp,
       epoch_ms(timestamp_gps) AS gps_timestamp,
       latitude, longitude, spd AS speed_kmh,
       CAST(capture_timestamp AS DATE) AS capture_date,
       CAST(hour(capture_timestamp) AS BIGINT) AS capture_hour,
       CAST(dayofweek(capture_timestamp) + 1 AS BIGINT) AS day_of_week,
       TRUE AS is_valid_location,
       CASE WHEN spd = 0 THEN 'Parado' WHEN spd > 0 AND spd <= 20 THEN 'Lento'
            WHEN spd > 20 AND spd <= 50 THEN 'Normal' WHEN spd > 50 THEN 'Rápido'
            ELSE 'Desconhecido' END AS speed_category,
       CASE WHEN hour(capture_timestamp) BETWEEN 6 AND 11 THEN 'Manhã'
            WHEN hour(capture_timestamp) BETWEEN 12 AND 17 THEN 'Tarde'
            WHEN hour(capture_timestamp) BETWEEN 18 AND 23 THEN 'Noite'
            ELSE 'Madrugada' END AS period_of_day,
       raw_data,
       md5(regexp_replace(regexp_replace(strftime(capture_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\.$', '')
           || vehicle_id || CAST(latitude AS VARCHAR) || CAST(longitude AS VARCHAR)) AS row_hash
FROM kept
"""

# Silver B in DuckDB SQL; processed_at is left out of comparisons.
SILVER_B_SQL = r"""
SELECT capture_timestamp AS "timestamp", vehicle_id, line, latitude, longitude, speed AS speed_kmh,
       timestamp_gps AS gps_timestamp, placa, sentido, trajeto,
       CASE WHEN speed = 0 THEN 'parado' WHEN speed < 20 THEN 'lento'
            WHEN speed < 40 THEN 'moderado' ELSE 'rapido' END AS speed_category,
       CASE WHEN hour(capture_timestamp) BETWEEN 6 AND 11 THEN 'manha'
            WHEN hour(capture_timestamp) BETWEEN 12 AND 17 THEN 'tarde'
            WHEN hour(capture_timestamp) BETWEEN 18 AND 23 THEN 'noite'
            ELSE 'madrugada' END AS period_of_day,
       md5(vehicle_id || '_' || regexp_replace(regexp_replace(
           strftime(capture_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\.$', '')) AS record_hash,
       current_timestamp AS processed_at
FROM gps_pings
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND line IS NOT NULL AND line <> '0'
"""
