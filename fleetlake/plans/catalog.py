"""Catalog objects: external bronze tables, storage-free silver views and
documented, day-partitioned gold tables.

Views store SQL text, so each read re-plans over the current bronze table;
``refresh_table`` makes files landed after registration visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans.sinks import write_gold_line_metrics, write_gold_line_summary
from fleetlake.schemas import GOLD_A_COLUMNS, GOLD_A_DDL
from fleetlake.sources import csv_files as C

BRONZE_DB, SILVER_DB, GOLD_DB = "bronze", "silver", "gold"

# Column descriptions stored with each layer's table or view.
SILVER_A_DOCS = {
    "vehicle_id": "Vehicle code as the feed sent it",
    "line": "Line code as the feed sent it; NULL when absent",
    "capture_timestamp": "When the fleet snapshot holding this ping was taken (UTC)",
    "gps_timestamp": "The vehicle's own fix time",
    "latitude": "Latitude in degrees, inside the city box",
    "longitude": "Longitude in degrees, inside the city box",
    "speed_kmh": "Reported speed in km/h; NULL when missing or not a number",
    "capture_date": "UTC date of the capture",
    "capture_hour": "UTC hour of the capture, 0-23",
    "day_of_week": "Day of week of the capture, Sunday = 1",
    "is_valid_location": "Always true: rows outside the city box are removed",
    "speed_category": "Speed band: Parado, Lento, Normal, Rápido or Desconhecido",
    "period_of_day": "Period of the capture hour: Manhã, Tarde, Noite or Madrugada",
    "raw_data": "The original feed record as text",
    "row_hash": "MD5 of capture time, vehicle and position texts",
}
SILVER_B_DOCS = {
    "timestamp": "Capture time of the snapshot (UTC)",
    "vehicle_id": "Vehicle code as the feed sent it",
    "line": "Line code; never NULL or '0'",
    "latitude": "Latitude in degrees",
    "longitude": "Longitude in degrees",
    "speed_kmh": "Reported speed in km/h",
    "gps_timestamp": "The vehicle's own fix time, epoch milliseconds",
    "placa": "Plate",
    "sentido": "Direction: ida (outbound) or volta (return)",
    "trajeto": "Route text",
    "speed_category": "Speed band: parado, lento, moderado or rapido",
    "period_of_day": "Period of the capture hour: manha, tarde, noite or madrugada",
    "record_hash": "MD5 of vehicle id, '_' and capture time text",
    "processed_at": "When the row was read",
}
GOLD_A_DOCS = {
    "date_partition": "UTC capture date; one storage partition per day",
    "line": "Line code; NULL lines form their own group",
    "period_of_day": "Period of day of the captures",
    "total_vehicles": "Distinct vehicles seen",
    "total_observations": "Pings counted",
    "avg_speed_kmh": "Mean speed, 2 places",
    "min_speed_kmh": "Lowest speed, 2 places",
    "max_speed_kmh": "Highest speed, 2 places",
    "stddev_speed_kmh": "Sample standard deviation of speed; NULL below two values",
    "vehicles_stopped": "Pings banded Parado",
    "vehicles_slow": "Pings banded Lento",
    "vehicles_normal": "Pings banded Normal",
    "vehicles_fast": "Pings banded Rápido",
    "avg_latitude": "Mean latitude, 6 places",
    "avg_longitude": "Mean longitude, 6 places",
    "first_hour": "Earliest capture hour",
    "last_hour": "Latest capture hour",
    "processed_at": "When the row was computed",
    "pct_vehicles_stopped": "Stopped pings per distinct vehicle, times 100; can exceed 100",
    "pct_vehicles_slow": "Slow pings per distinct vehicle, times 100; can exceed 100",
    "pct_vehicles_normal": "Normal pings per distinct vehicle, times 100; can exceed 100",
    "pct_vehicles_fast": "Fast pings per distinct vehicle, times 100; can exceed 100",
    "avg_observations_per_vehicle": "Pings per distinct vehicle, 2 places",
}
GOLD_B_DOCS = {
    "linha": "Line code",
    "total_veiculos": "Distinct vehicles over all history",
    "velocidade_media_kmh": "Mean speed, 2 places",
    "velocidade_maxima_kmh": "Highest speed, 2 places",
    "velocidade_minima_kmh": "Lowest speed, 2 places",
    "ultima_atualizacao": "Latest capture time",
    "latitude_media": "Mean latitude, 6 places",
    "longitude_media": "Mean longitude, 6 places",
    "veiculos_parados": "Pings banded parado",
    "veiculos_lentos": "Pings banded lento",
    "veiculos_moderados": "Pings banded moderado",
    "veiculos_rapidos": "Pings banded rapido",
    "registros_manha": "Morning pings",
    "registros_tarde": "Afternoon pings",
    "registros_noite": "Evening pings",
    "registros_madrugada": "Small-hours pings",
    "registros_ida": "Outbound pings",
    "registros_volta": "Return pings",
    "total_registros": "Pings counted",
    "processado_em": "When the row was computed",
    "update_date": "UTC day of the latest capture; the storage partition",
}
TABLE_DOCS = {
    "silver_a": "Cleaned pings: complete, inside the city box, newest fix per vehicle and capture",
    "silver_b": "Enriched pings: world-valid positions with a line, duplicates kept",
    "gold_a": "Line metrics per capture date, line and period of day",
    "gold_b": "All-time summary per line",
}


def _q(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def ensure_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def refresh_table(spark: SparkSession, name: str, partitioned: bool = False) -> None:
    """Pick up files written after registration."""
    if partitioned:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)


def register_parquet_table(spark: SparkSession, name: str, path: str, ddl: str | None = None,
                           docs: dict[str, str] | None = None, partitioned_by: list[str] | None = None,
                           comment: str | None = None, replace: bool = False) -> None:
    """External Parquet table over ``path``; an existing table is kept unless
    ``replace`` (dropping an external table leaves its files alone)."""
    ensure_database(spark, name.split(".")[0])
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ""
    if ddl:
        docs = docs or {}
        parts = []
        for spec in ddl.split(", "):
            col = spec.split()[0]
            doc = f" COMMENT '{_q(docs[col])}'" if col in docs else ""
            parts.append(f"`{col}` {spec.split(None, 1)[1]}{doc}")
        cols = "(" + ", ".join(parts) + ")"
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    text = f" COMMENT '{_q(comment)}'" if comment else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {cols} USING parquet{part} LOCATION '{_q(path)}'{text}")
    refresh_table(spark, name, bool(partitioned_by))


# ------------------------------------------------------------------ bronze

def bronze_tolerant_sql(raw_table: str) -> str:
    """Spark SQL of the tolerant CSV load over a whole-text table of files."""
    opts = ", ".join(f"'{k}', '{_q(v)}'" for k, v in C._CSV_OPTS.items())
    ddl = C._RAW_DDL
    exprs = []
    for i, (name, kind) in enumerate(zip(C.BRONZE_B_COLUMNS, C._TYPES)):
        t = f"nullif(_f.f{i}, '')"
        if kind == "timestamp":
            e = f"try_to_timestamp({t})"
        elif kind == "double":
            e = f"try_cast({t} AS DOUBLE)"
        elif kind == "bigint":
            dec = f"try_cast({t} AS DECIMAL(38,6))"
            e = f"coalesce(try_cast({t} AS BIGINT), CASE WHEN {dec} = floor({dec}) THEN try_cast({dec} AS BIGINT) END)"
        else:
            e = t
        exprs.append(f"{e} AS `{name}`")
    name_expr = "regexp_extract(file_path, r'([^/]*)$', 1)"
    digits = f"regexp_extract({name_expr}, r'{C.PARTITION_PATTERN}', 1)"
    exprs.append(f"CASE WHEN {digits} <> '' THEN try_to_date({digits}, 'yyyyMMdd') END AS data_partition")
    return f"""
SELECT {', '.join(exprs)}
FROM (
  SELECT file_path, from_csv(record, '{ddl}', map({opts})) AS _f
  FROM (
    SELECT _metadata.file_path AS file_path,
           posexplode(regexp_extract_all(value, r'{C.RECORD_PATTERN}', 0)) AS (line_no, record)
    FROM {raw_table}
  ) WHERE line_no > 0
)"""


def register_bronze_table(spark: SparkSession, name: str, landing_path: str) -> DataFrame:
    """Make landed CSV files queryable as ``name``: an external whole-text table
    over the landing folder (``<name>_files``) and a view that parses it the
    tolerant way. Registering again keeps both and refreshes the listing."""
    if "." in name:
        ensure_database(spark, name.split(".")[0])
    raw = f"{name}_files"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {raw} (value STRING) USING text "
              f"OPTIONS (wholetext 'true', recursiveFileLookup 'true') LOCATION '{_q(landing_path)}'")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {bronze_tolerant_sql(raw)}")
    refresh_table(spark, raw)
    return spark.table(name)


# ------------------------------------------------------------------ silver

SILVER_A_SPARK_SQL = """
SELECT vehicle_id, line, capture_timestamp, timestamp_millis(timestamp_gps) AS gps_timestamp,
       latitude, longitude, speed_kmh, to_date(capture_timestamp) AS capture_date,
       CAST(hour(capture_timestamp) AS BIGINT) AS capture_hour,
       CAST(dayofweek(capture_timestamp) AS BIGINT) AS day_of_week, TRUE AS is_valid_location,
       CASE WHEN speed_kmh = 0 THEN 'Parado' WHEN speed_kmh > 0 AND speed_kmh <= 20 THEN 'Lento'
            WHEN speed_kmh > 20 AND speed_kmh <= 50 THEN 'Normal' WHEN speed_kmh > 50 THEN 'Rápido'
            ELSE 'Desconhecido' END AS speed_category,
       CASE WHEN hour(capture_timestamp) BETWEEN 6 AND 11 THEN 'Manhã'
            WHEN hour(capture_timestamp) BETWEEN 12 AND 17 THEN 'Tarde'
            WHEN hour(capture_timestamp) BETWEEN 18 AND 23 THEN 'Noite' ELSE 'Madrugada' END AS period_of_day,
       raw_data,
       md5(concat(CAST(capture_timestamp AS STRING), vehicle_id, CAST(latitude AS STRING),
                  CAST(longitude AS STRING))) AS row_hash
FROM (
  SELECT *, CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed_kmh,
         row_number() OVER (PARTITION BY vehicle_id, capture_timestamp
                            ORDER BY timestamp_gps DESC NULLS LAST, raw_data ASC NULLS LAST) AS _rank
  FROM {bronze}
  WHERE vehicle_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND latitude BETWEEN -23.0 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1
) WHERE _rank = 1
"""

SILVER_B_SPARK_SQL = """
SELECT capture_timestamp AS `timestamp`, vehicle_id, line, latitude, longitude, speed AS speed_kmh,
       timestamp_gps AS gps_timestamp, placa, sentido, trajeto,
       CASE WHEN speed = 0 THEN 'parado' WHEN speed < 20 THEN 'lento'
            WHEN speed < 40 THEN 'moderado' ELSE 'rapido' END AS speed_category,
       CASE WHEN hour(capture_timestamp) BETWEEN 6 AND 11 THEN 'manha'
            WHEN hour(capture_timestamp) BETWEEN 12 AND 17 THEN 'tarde'
            WHEN hour(capture_timestamp) BETWEEN 18 AND 23 THEN 'noite' ELSE 'madrugada' END AS period_of_day,
       md5(concat(vehicle_id, '_', CAST(capture_timestamp AS STRING))) AS record_hash,
       current_timestamp() AS processed_at
FROM {bronze}
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND line IS NOT NULL AND line <> '0'
"""


def _view_columns(docs: dict[str, str]) -> str:
    return "(" + ", ".join(f"`{c}` COMMENT '{_q(d)}'" for c, d in docs.items()) + ")"


def publish_silver_views(spark: SparkSession, bronze_table: str,
                         names: tuple[str, str] = (f"{SILVER_DB}.stg_pings_cleaned",
                                                   f"{SILVER_DB}.stg_pings_enriched")) -> tuple[str, str]:
    """Create or replace the two silver views over ``bronze_table``, with
    column descriptions. Nothing is stored."""
    ensure_database(spark, names[0].split(".")[0])
    a, b = names
    spark.sql(f"CREATE OR REPLACE VIEW {a} {_view_columns(SILVER_A_DOCS)} "
              f"COMMENT '{_q(TABLE_DOCS['silver_a'])}' AS {SILVER_A_SPARK_SQL.format(bronze=bronze_table)}")
    spark.sql(f"CREATE OR REPLACE VIEW {b} {_view_columns(SILVER_B_DOCS)} "
              f"COMMENT '{_q(TABLE_DOCS['silver_b'])}' AS {SILVER_B_SPARK_SQL.format(bronze=bronze_table)}")
    return a, b


# -------------------------------------------------------------------- gold

GOLD_B_DDL = (
    "linha string, total_veiculos bigint, velocidade_media_kmh double, velocidade_maxima_kmh double, "
    "velocidade_minima_kmh double, ultima_atualizacao timestamp, latitude_media double, "
    "longitude_media double, veiculos_parados bigint, veiculos_lentos bigint, veiculos_moderados bigint, "
    "veiculos_rapidos bigint, registros_manha bigint, registros_tarde bigint, registros_noite bigint, "
    "registros_madrugada bigint, registros_ida bigint, registros_volta bigint, total_registros bigint, "
    "processado_em timestamp, update_date date"
)


def _gold_a_table_ddl() -> str:
    # Partition columns go last in a partitioned table's schema.
    specs = GOLD_A_DDL.split(", ")
    return ", ".join([s for s in specs if not s.startswith("date_partition ")] + ["date_partition date"])


def store_line_metrics(spark: SparkSession, gold: DataFrame, path: str, name: str = f"{GOLD_DB}.line_metrics",
                       dynamic: bool = False) -> DataFrame:
    """Write gold A by day (full rebuild, or only its days when ``dynamic``),
    register it with descriptions and return the stored table."""
    write_gold_line_metrics(gold, path, dynamic)
    register_parquet_table(spark, name, path, _gold_a_table_ddl(), GOLD_A_DOCS, ["date_partition"],
                           TABLE_DOCS["gold_a"], replace=True)
    return spark.table(name).select(*GOLD_A_COLUMNS)


def store_line_summary(spark: SparkSession, gold_b: DataFrame, path: str,
                       name: str = f"{GOLD_DB}.line_summary") -> DataFrame:
    """Replace gold B whole, register it with descriptions, return it."""
    write_gold_line_summary(gold_b, path)
    register_parquet_table(spark, name, path, GOLD_B_DDL, GOLD_B_DOCS, ["update_date"], TABLE_DOCS["gold_b"],
                           replace=True)
    return spark.table(name).drop("update_date")


def table_docs(spark: SparkSession, name: str) -> DataFrame:
    """(column, comment) of a registered table or view."""
    return spark.sql(f"DESCRIBE TABLE {name}").where("col_name NOT LIKE '#%' AND col_name <> ''") \
        .select("col_name", "comment").dropDuplicates(["col_name"])


def publish_silver_views_over(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the stored bronze pings as ``bronze.gps_pings`` and publish both
    silver views over it; returns the first view."""
    from fleetlake.sources.tables import table_path
    register_parquet_table(spark, f"{BRONZE_DB}.gps_pings", table_path(tables_dir, "gps_pings"), replace=True)
    a, _b = publish_silver_views(spark, f"{BRONZE_DB}.gps_pings")
    return spark.table(a)


def document_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build silver and gold, store them with table and column descriptions,
    and return every stored description as (table_name, column_name, comment)."""
    from fleetlake.plans.layers import gold_a, gold_b
    from fleetlake.session import work_dir
    root = root or work_dir(spark, "documented")
    publish_silver_views_over(spark, tables_dir)
    store_line_metrics(spark, gold_a(spark, tables_dir), f"{root}/gold_line_metrics")
    store_line_summary(spark, gold_b(spark, tables_dir), f"{root}/gold_line_summary")
    names = [f"{SILVER_DB}.stg_pings_cleaned", f"{SILVER_DB}.stg_pings_enriched",
             f"{GOLD_DB}.line_metrics", f"{GOLD_DB}.line_summary"]
    parts = [table_docs(spark, n).selectExpr(f"'{n}' AS table_name", "col_name AS column_name", "comment")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_pings_chain_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver A, published as the silver view over the stored bronze pings and
    read back through it."""
    return publish_silver_views_over(spark, tables_dir)


def enrich_pings_chain_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver B, published as the silver view over the stored bronze pings and
    read back through it (``processed_at`` is the read's time)."""
    publish_silver_views_over(spark, tables_dir)
    return spark.table(f"{SILVER_DB}.stg_pings_enriched")
