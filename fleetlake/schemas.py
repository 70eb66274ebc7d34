"""Fixed schemas of every layer, in column order."""

from __future__ import annotations

from pyspark.sql import types as T


# Bronze as source A reads the landed CSV files: eleven columns bound by position.
BRONZE_A_DDL = (
    "capture_timestamp timestamp, vehicle_id string, line string, latitude double, "
    "longitude double, speed double, timestamp_gps bigint, placa string, sentido string, "
    "trajeto string, raw_data string"
)
BRONZE_A_COLUMNS = [c.split()[0] for c in BRONZE_A_DDL.split(", ")]

# The stored bronze table also records the landed file each row came from.
BRONZE_TABLE_DDL = BRONZE_A_DDL + ", source_file string"
BRONZE_TABLE_COLUMNS = BRONZE_A_COLUMNS + ["source_file"]

# Source B binds the same eleven positions to other names, plus the file's date.
BRONZE_B_COLUMNS = [
    "timestamp", "vehicle_id", "line", "latitude", "longitude", "speed", "gps_timestamp",
    "placa", "sentido", "trajeto", "raw_data",
]
BRONZE_B_DDL = (
    "timestamp timestamp, vehicle_id string, line string, latitude double, longitude double, "
    "speed double, gps_timestamp bigint, placa string, sentido string, trajeto string, "
    "raw_data string, data_partition date"
)

FEED_SNAPSHOTS_DDL = (
    "snapshot_id bigint, feed string, capture_timestamp timestamp, received_at timestamp, body string"
)

PINGS_DDL = (
    "snapshot_id bigint, feed string, capture_timestamp timestamp, vehicle_id string, line string, "
    "latitude double, longitude double, speed double, timestamp_gps bigint, placa string, "
    "sentido string, trajeto string, raw_data string"
)

SILVER_A_COLUMNS = [
    "vehicle_id", "line", "capture_timestamp", "gps_timestamp", "latitude", "longitude",
    "speed_kmh", "capture_date", "capture_hour", "day_of_week", "is_valid_location",
    "speed_category", "period_of_day", "raw_data", "row_hash",
]

SILVER_B_COLUMNS = [
    "timestamp", "vehicle_id", "line", "latitude", "longitude", "speed_kmh", "gps_timestamp",
    "placa", "sentido", "trajeto", "speed_category", "period_of_day", "record_hash",
    "processed_at",
]

GOLD_A_DDL = (
    "date_partition date, line string, period_of_day string, total_vehicles bigint, "
    "total_observations bigint, avg_speed_kmh double, min_speed_kmh double, max_speed_kmh double, "
    "stddev_speed_kmh double, vehicles_stopped bigint, vehicles_slow bigint, "
    "vehicles_normal bigint, vehicles_fast bigint, avg_latitude double, avg_longitude double, "
    "first_hour bigint, last_hour bigint, processed_at timestamp, pct_vehicles_stopped double, "
    "pct_vehicles_slow double, pct_vehicles_normal double, pct_vehicles_fast double, "
    "avg_observations_per_vehicle double"
)
GOLD_A_COLUMNS = [c.split()[0] for c in GOLD_A_DDL.split(", ")]
GOLD_A_KEY = ["date_partition", "line", "period_of_day"]

GOLD_B_COLUMNS = [
    "linha", "total_veiculos", "velocidade_media_kmh", "velocidade_maxima_kmh",
    "velocidade_minima_kmh", "ultima_atualizacao", "latitude_media", "longitude_media",
    "veiculos_parados", "veiculos_lentos", "veiculos_moderados", "veiculos_rapidos",
    "registros_manha", "registros_tarde", "registros_noite", "registros_madrugada",
    "registros_ida", "registros_volta", "total_registros", "processado_em",
]


def schema(ddl: str) -> T.StructType:
    """A ``StructType`` from a DDL column list."""
    return T.StructType.fromDDL(ddl)
