"""Gold aggregates: line metrics per day and period (gold A) and the all-time
line summary (gold B), plus observation-based band shares.

Each is one ``groupBy().agg()``: partial aggregation runs map-side, so a busy
line costs one partial row per task before the shuffle. The exact distinct
vehicle count is planned by Spark as a two-level aggregate keyed first on
(group, vehicle_id), which also spreads a hot group across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.telemetry import BANDS_A, BANDS_B, PERIODS_B, count_where, pct, ratio
from fleetlake.schemas import GOLD_A_COLUMNS, GOLD_B_COLUMNS


def line_metrics(silver_a: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Gold A: one row per (capture_date, line, period_of_day) of silver A.

    Band counts count pings; the ``pct_vehicles_*`` ratios divide them by
    distinct vehicles, so they can exceed 100.
    """
    processed_at = processed_at if processed_at is not None else F.current_timestamp()
    stopped, slow, normal, fast, _unknown = BANDS_A
    band = F.col("speed_category")
    speed = F.col("speed_kmh")
    g = silver_a.groupBy(F.col("capture_date").alias("date_partition"), "line", "period_of_day").agg(
        F.count_distinct("vehicle_id").alias("total_vehicles"),
        F.count(F.lit(1)).alias("total_observations"),
        F.round(F.avg(speed), 2).alias("avg_speed_kmh"),
        F.round(F.min(speed), 2).alias("min_speed_kmh"),
        F.round(F.max(speed), 2).alias("max_speed_kmh"),
        F.round(F.stddev_samp(speed), 2).alias("stddev_speed_kmh"),
        count_where(band == stopped).alias("vehicles_stopped"),
        count_where(band == slow).alias("vehicles_slow"),
        count_where(band == normal).alias("vehicles_normal"),
        count_where(band == fast).alias("vehicles_fast"),
        F.round(F.avg("latitude"), 6).alias("avg_latitude"),
        F.round(F.avg("longitude"), 6).alias("avg_longitude"),
        F.min("capture_hour").alias("first_hour"),
        F.max("capture_hour").alias("last_hour"),
    )
    return g.select(
        *[c for c in GOLD_A_COLUMNS if c not in _GOLD_A_DERIVED],
        processed_at.alias("processed_at"),
        pct("vehicles_stopped", "total_vehicles").alias("pct_vehicles_stopped"),
        pct("vehicles_slow", "total_vehicles").alias("pct_vehicles_slow"),
        pct("vehicles_normal", "total_vehicles").alias("pct_vehicles_normal"),
        pct("vehicles_fast", "total_vehicles").alias("pct_vehicles_fast"),
        ratio("total_observations", "total_vehicles").alias("avg_observations_per_vehicle"),
    )


_GOLD_A_DERIVED = {
    "processed_at", "pct_vehicles_stopped", "pct_vehicles_slow", "pct_vehicles_normal",
    "pct_vehicles_fast", "avg_observations_per_vehicle",
}


def line_summary(silver_b: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Gold B: one row per line over all of silver B."""
    processed_at = processed_at if processed_at is not None else F.current_timestamp()
    stopped, slow, moderate, fast = BANDS_B
    morning, afternoon, night, small_hours = PERIODS_B
    band, period, direction = F.col("speed_category"), F.col("period_of_day"), F.col("sentido")
    speed = F.col("speed_kmh")
    g = silver_b.groupBy(F.col("line").alias("linha")).agg(
        F.count_distinct("vehicle_id").alias("total_veiculos"),
        F.round(F.avg(speed), 2).alias("velocidade_media_kmh"),
        F.round(F.max(speed), 2).alias("velocidade_maxima_kmh"),
        F.round(F.min(speed), 2).alias("velocidade_minima_kmh"),
        F.max("timestamp").alias("ultima_atualizacao"),
        F.round(F.avg("latitude"), 6).alias("latitude_media"),
        F.round(F.avg("longitude"), 6).alias("longitude_media"),
        count_where(band == stopped).alias("veiculos_parados"),
        count_where(band == slow).alias("veiculos_lentos"),
        count_where(band == moderate).alias("veiculos_moderados"),
        count_where(band == fast).alias("veiculos_rapidos"),
        count_where(period == morning).alias("registros_manha"),
        count_where(period == afternoon).alias("registros_tarde"),
        count_where(period == night).alias("registros_noite"),
        count_where(period == small_hours).alias("registros_madrugada"),
        count_where(direction == "ida").alias("registros_ida"),
        count_where(direction == "volta").alias("registros_volta"),
        F.count(F.lit(1)).alias("total_registros"),
    )
    return g.withColumn("processado_em", processed_at).select(*GOLD_B_COLUMNS)


def band_shares_of_observations(silver_a: DataFrame) -> DataFrame:
    """Speed band shares as true percentages of observations per gold A key."""
    stopped, slow, normal, fast, unknown = BANDS_A
    band = F.col("speed_category")
    g = silver_a.groupBy(F.col("capture_date").alias("date_partition"), "line", "period_of_day").agg(
        F.count(F.lit(1)).alias("total_observations"),
        count_where(band == stopped).alias("_stopped"),
        count_where(band == slow).alias("_slow"),
        count_where(band == normal).alias("_normal"),
        count_where(band == fast).alias("_fast"),
        count_where(band == unknown).alias("_unknown"),
    )
    return g.select(
        "date_partition", "line", "period_of_day", "total_observations",
        *[pct(f"_{b}", "total_observations").alias(f"pct_obs_{b}")
          for b in ("stopped", "slow", "normal", "fast", "unknown")],
    )


def _duckdb_over(silver_sql: str, body: str) -> str:
    return f"WITH silver AS ({silver_sql})\n{body}"


# Gold A over a ``silver`` relation (silver A), in DuckDB SQL.
LINE_METRICS_SQL_BODY = """
SELECT date_partition, line, period_of_day, total_vehicles, total_observations,
       avg_speed_kmh, min_speed_kmh, max_speed_kmh, stddev_speed_kmh,
       vehicles_stopped, vehicles_slow, vehicles_normal, vehicles_fast,
       avg_latitude, avg_longitude, first_hour, last_hour, processed_at,
       round(vehicles_stopped / total_vehicles * 100, 2) AS pct_vehicles_stopped,
       round(vehicles_slow / total_vehicles * 100, 2) AS pct_vehicles_slow,
       round(vehicles_normal / total_vehicles * 100, 2) AS pct_vehicles_normal,
       round(vehicles_fast / total_vehicles * 100, 2) AS pct_vehicles_fast,
       round(total_observations / total_vehicles, 2) AS avg_observations_per_vehicle
FROM (
  SELECT capture_date AS date_partition, line, period_of_day,
         count(DISTINCT vehicle_id) AS total_vehicles, count(*) AS total_observations,
         round(avg(speed_kmh), 2) AS avg_speed_kmh, round(min(speed_kmh), 2) AS min_speed_kmh,
         round(max(speed_kmh), 2) AS max_speed_kmh, round(stddev_samp(speed_kmh), 2) AS stddev_speed_kmh,
         count(*) FILTER (WHERE speed_category = 'Parado') AS vehicles_stopped,
         count(*) FILTER (WHERE speed_category = 'Lento') AS vehicles_slow,
         count(*) FILTER (WHERE speed_category = 'Normal') AS vehicles_normal,
         count(*) FILTER (WHERE speed_category = 'Rápido') AS vehicles_fast,
         round(avg(latitude), 6) AS avg_latitude, round(avg(longitude), 6) AS avg_longitude,
         min(capture_hour) AS first_hour, max(capture_hour) AS last_hour,
         current_timestamp AS processed_at
  FROM silver GROUP BY ALL
) g
"""

# Gold B over silver B, in DuckDB SQL.
LINE_SUMMARY_SQL_BODY = """
SELECT line AS linha, count(DISTINCT vehicle_id) AS total_veiculos,
       round(avg(speed_kmh), 2) AS velocidade_media_kmh, round(max(speed_kmh), 2) AS velocidade_maxima_kmh,
       round(min(speed_kmh), 2) AS velocidade_minima_kmh, max("timestamp") AS ultima_atualizacao,
       round(avg(latitude), 6) AS latitude_media, round(avg(longitude), 6) AS longitude_media,
       count(*) FILTER (WHERE speed_category = 'parado') AS veiculos_parados,
       count(*) FILTER (WHERE speed_category = 'lento') AS veiculos_lentos,
       count(*) FILTER (WHERE speed_category = 'moderado') AS veiculos_moderados,
       count(*) FILTER (WHERE speed_category = 'rapido') AS veiculos_rapidos,
       count(*) FILTER (WHERE period_of_day = 'manha') AS registros_manha,
       count(*) FILTER (WHERE period_of_day = 'tarde') AS registros_tarde,
       count(*) FILTER (WHERE period_of_day = 'noite') AS registros_noite,
       count(*) FILTER (WHERE period_of_day = 'madrugada') AS registros_madrugada,
       count(*) FILTER (WHERE sentido = 'ida') AS registros_ida,
       count(*) FILTER (WHERE sentido = 'volta') AS registros_volta,
       count(*) AS total_registros, current_timestamp AS processado_em
FROM silver GROUP BY line
"""

# Observation shares per gold A key, in DuckDB SQL.
BAND_SHARES_SQL_BODY = """
SELECT capture_date AS date_partition, line, period_of_day, count(*) AS total_observations,
       round(count(*) FILTER (WHERE speed_category = 'Parado') / count(*) * 100, 2) AS pct_obs_stopped,
       round(count(*) FILTER (WHERE speed_category = 'Lento') / count(*) * 100, 2) AS pct_obs_slow,
       round(count(*) FILTER (WHERE speed_category = 'Normal') / count(*) * 100, 2) AS pct_obs_normal,
       round(count(*) FILTER (WHERE speed_category = 'Rápido') / count(*) * 100, 2) AS pct_obs_fast,
       round(count(*) FILTER (WHERE speed_category = 'Desconhecido') / count(*) * 100, 2) AS pct_obs_unknown
FROM silver GROUP BY ALL
"""


def line_metrics_sql(silver_a_sql: str) -> str:
    return _duckdb_over(silver_a_sql, LINE_METRICS_SQL_BODY)


def line_summary_sql(silver_b_sql: str) -> str:
    return _duckdb_over(silver_b_sql, LINE_SUMMARY_SQL_BODY)


def band_shares_sql(silver_a_sql: str) -> str:
    return _duckdb_over(silver_a_sql, BAND_SHARES_SQL_BODY)
