"""Reports, dashboard feeds and load verification over bronze, silver and gold.

All are aggregations with map-side partial aggregation, top-k sorts (Spark's
``TakeOrderedAndProject``: a per-partition top-k, then one merge of k rows per
partition) or narrow filters. Per-vehicle sequence analysis is split by
vehicle and day so that one busy vehicle never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.telemetry import (
    BANDS_A, count_where, nan_to_null, pct, speed_band_a, speed_band_b, whole_minutes_between,
    whole_seconds_between,
)
from fleetlake.operators.clean import chain_a_valid, chain_b_valid
from fleetlake.schemas import GOLD_A_KEY
from fleetlake.session import materialize

STOPPED = BANDS_A[0]


def _avg2(c: str = "speed_kmh") -> Column:
    return F.round(F.avg(c), 2)


# ------------------------------------------------------------ dashboard feeds

def hourly_line_activity(silver: DataFrame) -> DataFrame:
    return silver.groupBy("capture_date", "capture_hour", "line").agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count(F.lit(1)).alias("pings"),
        _avg2().alias("avg_speed_kmh"),
        count_where(F.col("speed_category") == STOPPED).alias("stopped_pings"),
    )


def vehicle_daily_activity(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("capture_date").isNotNull()).groupBy("vehicle_id", "capture_date").agg(
        F.min("capture_timestamp").alias("first_capture"),
        F.max("capture_timestamp").alias("last_capture"),
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("line").alias("lines_served"),
        _avg2().alias("avg_speed_kmh"),
    )


def active_vehicles_per_line(silver: DataFrame) -> DataFrame:
    return silver.groupBy("capture_date", "line").agg(
        F.count_distinct("vehicle_id").alias("active_vehicles"),
        F.count(F.lit(1)).alias("pings"),
    )


def approx_fleet_size_per_line_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct vehicles per line and day: a fixed-size sketch per
    group, merged map-side, so no (group, vehicle) shuffle as exact counts need.
    At rsd 1% the 5% error bound is five standard errors; small groups are
    counted almost exactly by the sketch's sparse mode."""
    return silver.groupBy("capture_date", "line").agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles"),
        F.count(F.lit(1)).alias("pings"),
    )


def mean_speed_per_period(silver: DataFrame) -> DataFrame:
    return silver.groupBy("period_of_day").agg(
        _avg2().alias("avg_speed_kmh"),
        F.count(F.lit(1)).alias("observations"),
        F.count("speed_kmh").alias("speed_observations"),
    )


def grid_cell(c: str, cell: float) -> Column:
    """Cell index of a coordinate: floor(value / cell), the quotient first rounded
    to 6 places so an exact multiple starts its own cell."""
    return F.floor(F.round(F.col(c) / F.lit(cell), 6)).cast("long")


def position_heatmap(silver: DataFrame, cell: float = 0.01) -> DataFrame:
    return (silver.groupBy(grid_cell("latitude", cell).alias("cell_lat"),
                           grid_cell("longitude", cell).alias("cell_lon"))
                  .agg(F.count(F.lit(1)).alias("pings"),
                       F.count_distinct("vehicle_id").alias("vehicles"),
                       _avg2().alias("avg_speed_kmh")))


LATEST_COLUMNS = ["vehicle_id", "line", "capture_timestamp", "gps_timestamp", "latitude", "longitude",
                  "speed_kmh", "speed_category"]


def latest_position_per_vehicle(silver: DataFrame) -> DataFrame:
    """Each vehicle's newest silver row, as a hash aggregate (``max_by``): partial
    results per task, no sort, and no per-vehicle window."""
    rest = [c for c in LATEST_COLUMNS if c != "vehicle_id"]
    return (silver.where(F.col("capture_timestamp").isNotNull())
                  .groupBy("vehicle_id")
                  .agg(F.max_by(F.struct(*rest), "capture_timestamp").alias("r"))
                  .select("vehicle_id", *[F.col(f"r.{c}").alias(c) for c in rest]))


def stale_fix_summary(silver: DataFrame, max_minutes: int = 60) -> DataFrame:
    stale = F.abs(whole_minutes_between("capture_timestamp", "gps_timestamp")) > max_minutes
    g = silver.groupBy("capture_date", "line").agg(
        F.count(F.lit(1)).alias("pings"),
        count_where(stale).alias("stale_pings"),
        count_where(F.col("gps_timestamp").isNull()).alias("missing_fix"),
    )
    return g.withColumn("stale_pct", pct("stale_pings", "pings"))


def repeated_fix_report(silver: DataFrame) -> DataFrame:
    """Vehicles whose fix repeats across consecutive captures.

    Rows are ordered per vehicle by capture time; a row repeats when its fix
    equals the previous row's. To keep a busy vehicle from landing in one task,
    the ordered windows run per (vehicle, day); the link across midnight comes
    from a window over one summary row per (vehicle, day), which stays small.
    Runs get the capture time of their first row as id and are counted with a
    plain aggregate. The ordered projection is written once (eagerly) as a
    Parquet table in the checkpoint folder, so the two branches share one
    deduplication.
    """
    s = (silver.where(F.col("capture_timestamp").isNotNull() & F.col("gps_timestamp").isNotNull())
               .select("vehicle_id", "capture_timestamp", "gps_timestamp",
                       F.to_date("capture_timestamp").alias("_day")))
    wd = Window.partitionBy("vehicle_id", "_day").orderBy("capture_timestamp")
    # Both the rows and the per-day summary below read this narrow projection;
    # materializing it runs silver A's deduplication once, not once per branch.
    s = materialize(s.withColumn("_prev", F.lag("gps_timestamp").over(wd)), "repeated_fixes")
    inner_start = F.col("_prev").isNotNull() & (F.col("gps_timestamp") != F.col("_prev"))
    days = s.groupBy("vehicle_id", "_day").agg(
        F.min("capture_timestamp").alias("_first_ts"),
        F.min_by("gps_timestamp", "capture_timestamp").alias("_first_gps"),
        F.max_by("gps_timestamp", "capture_timestamp").alias("_last_gps"),
        F.max(F.when(inner_start, F.col("capture_timestamp"))).alias("_last_inner_start"),
    )
    wv = Window.partitionBy("vehicle_id").orderBy("_day")
    first_repeats = F.coalesce(F.col("_first_gps") == F.lag("_last_gps").over(wv), F.lit(False))
    days = days.withColumn("_first_repeats", first_repeats)
    day_last_start = F.coalesce(F.col("_last_inner_start"),
                                F.when(~F.col("_first_repeats"), F.col("_first_ts")))
    days = days.withColumn("_day_last_start", day_last_start)
    carry = F.last("_day_last_start", ignorenulls=True).over(
        wv.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("_carry_in", F.when(F.col("_first_repeats"), carry))
    rows = s.join(days.select("vehicle_id", "_day", "_first_ts", "_first_repeats", "_carry_in"),
                  ["vehicle_id", "_day"])
    is_first = F.col("capture_timestamp") == F.col("_first_ts")
    repeat = F.when(is_first, F.col("_first_repeats")).otherwise(F.col("gps_timestamp") == F.col("_prev"))
    rows = rows.withColumn("_repeat", repeat)
    run_start = F.last(F.when(~F.col("_repeat"), F.col("capture_timestamp")), ignorenulls=True).over(
        wd.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_run", F.coalesce(run_start, F.col("_carry_in")))
    runs = rows.groupBy("vehicle_id", "_run").agg(
        F.count(F.lit(1)).alias("_len"), count_where(F.col("_repeat")).alias("_repeats"))
    per_vehicle = runs.groupBy("vehicle_id").agg(
        F.sum("_repeats").cast("long").alias("repeats"),
        F.sum("_len").cast("long").alias("pings"),
        F.max("_len").cast("long").alias("longest_run"),
    )
    return per_vehicle.where(F.col("repeats") > 0)


# ----------------------------------------------------------------- cleaning

def cleaning_funnel(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per capture date: bronze rows, rows passing chain A's filters, silver rows."""
    b = bronze.groupBy(F.to_date("capture_timestamp").alias("capture_date")).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        count_where(chain_a_valid()).alias("valid_rows"),
    )
    s = silver.groupBy("capture_date").agg(F.count(F.lit(1)).alias("silver_rows"))
    j = b.join(s, b["capture_date"].eqNullSafe(s["capture_date"]), "left") \
        .select(b["capture_date"], "bronze_rows", "valid_rows",
                F.coalesce(s["silver_rows"], F.lit(0)).alias("silver_rows"))
    dup = F.col("valid_rows") - F.col("silver_rows")
    return j.select("capture_date", "bronze_rows", "valid_rows", "silver_rows",
                    dup.alias("duplicates_removed"),
                    pct("valid_rows", "bronze_rows").alias("valid_pct"),
                    pct(dup, "valid_rows").alias("duplicate_pct"))


def duplicate_pings_report(bronze: DataFrame) -> DataFrame:
    """(vehicle, capture) groups of chain A's valid rows holding two or more rows.

    The kept fix is the group's greatest non-NULL fix, which is what chain A's
    newest-fix rule keeps, so a hash aggregate answers without a window.
    """
    return (bronze.where(chain_a_valid()).groupBy("vehicle_id", "capture_timestamp")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_distinct("timestamp_gps").alias("distinct_fixes"),
                       F.max("timestamp_gps").alias("kept_gps_timestamp"))
                  .where("rows >= 2"))


def chain_disagreement_report(bronze: DataFrame) -> DataFrame:
    """Bronze rows counted by which chains keep them and the band each assigns."""
    kept_a = F.coalesce(chain_a_valid(), F.lit(False))
    kept_b = F.coalesce(chain_b_valid(), F.lit(False))
    return (bronze.select(kept_a.alias("kept_a"), kept_b.alias("kept_b"),
                          F.when(kept_a, speed_band_a(nan_to_null("speed"))).alias("band_a"),
                          F.when(kept_b, speed_band_b("speed")).alias("band_b"))
                  .groupBy("kept_a", "kept_b", "band_a", "band_b")
                  .agg(F.count(F.lit(1)).alias("rows")))


# -------------------------------------------------------------- load checks

def table_profile(df: DataFrame, ts: str = "capture_timestamp") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total_rows"), F.min(ts).alias("first_capture"),
                  F.max(ts).alias("last_capture"))


def layer_row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """(layer, row_count) for each named relation."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
             for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def newest_pings_order() -> list[Column]:
    """Newest capture first; ties by vehicle, newest fix, raw text, file."""
    return [
        F.col("capture_timestamp").desc_nulls_last(), F.col("vehicle_id").asc_nulls_last(),
        F.col("timestamp_gps").desc_nulls_last(), F.col("raw_data").asc_nulls_first(),
        F.col("source_file").asc_nulls_first(),
    ]


def newest_pings(bronze: DataFrame, k: int = 10) -> DataFrame:
    return bronze.orderBy(*newest_pings_order()).limit(k)


def gold_report_order() -> list[Column]:
    """Newest date first, then line (NULL first), then period of day."""
    return [F.col("date_partition").desc_nulls_last(), F.col("line").asc_nulls_first(),
            F.col("period_of_day").asc_nulls_first()]


def newest_gold_rows(gold: DataFrame, k: int = 10) -> DataFrame:
    return (gold.orderBy(*gold_report_order()).limit(k)
                .select(*GOLD_A_KEY, "total_vehicles", "total_observations", "avg_speed_kmh"))


def gold_report_sorted(gold: DataFrame) -> DataFrame:
    """The whole table, sorted: Spark range-partitions on the sort key and sorts
    each range, so the sort scales out and the output is globally ordered."""
    return (gold.select(*GOLD_A_KEY, "total_vehicles", "total_observations", "avg_speed_kmh",
                        "pct_vehicles_stopped")
                .orderBy(*gold_report_order()))


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    return df.limit(n)


def pings_since(silver: DataFrame, as_of: Column, days_back: int = 1) -> DataFrame:
    """Silver rows dated on or after the UTC date of ``as_of`` minus ``days_back``."""
    return silver.where(F.col("capture_date") >= F.date_sub(F.to_date(as_of), days_back)).drop("row_hash")


def ten_minute_windows(bronze: DataFrame, width_minutes: int = 10) -> DataFrame:
    """Fixed capture windows aligned to the epoch, with captures, pings and vehicles."""
    w = F.window("capture_timestamp", f"{width_minutes} minutes")
    return (bronze.where(F.col("capture_timestamp").isNotNull()).groupBy(w.alias("w"))
                  .agg(F.count_distinct("capture_timestamp").alias("captures"),
                       F.count(F.lit(1)).alias("pings"),
                       F.count_distinct("vehicle_id").alias("vehicles"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "captures", "pings", "vehicles"))


# ------------------------------------------------------------------- lag

def gold_lag(silver: DataFrame, stored_gold: DataFrame, as_of: Column,
             max_lag_seconds: int = 7200) -> DataFrame:
    """Gold keys whose oldest pending silver ping waited over two hours.

    A ping is pending when its key has no stored row or it is later than the
    key's latest stored ``processed_at``. The stored side is first reduced to
    one row per key, so the join is many-to-one; silver is pre-aggregated per
    (key, capture time) before the join to shrink the shuffled side.
    """
    g = stored_gold.groupBy(*GOLD_A_KEY).agg(F.max("processed_at").alias("_stored_at"))
    g = g.select(*[F.col(k).alias(f"_g_{k}") for k in GOLD_A_KEY], "_stored_at", F.lit(True).alias("_has"))
    s = silver.groupBy(F.col("capture_date").alias("date_partition"), "line", "period_of_day",
                       "capture_timestamp").agg(F.count(F.lit(1)).alias("_n"))
    cond = [s[k].eqNullSafe(g[f"_g_{k}"]) for k in GOLD_A_KEY]
    j = s.join(g, cond, "left")
    pending = F.col("_has").isNull() | (F.col("capture_timestamp") > F.col("_stored_at"))
    agg = (j.where(pending).groupBy(*GOLD_A_KEY)
            .agg(F.sum("_n").cast("long").alias("pending_rows"),
                 F.min("capture_timestamp").alias("oldest_pending")))
    lag = whole_seconds_between("oldest_pending", as_of)
    too_old = F.col("oldest_pending") < as_of - F.make_dt_interval(secs=F.lit(max_lag_seconds))
    return agg.where(too_old).withColumn("lag_seconds", lag)


# ---------------------------------------------------------------- DuckDB SQL
# What several reports return, stated in DuckDB SQL over a ``silver`` relation
# (silver A) or the stored tables, to test the DataFrame versions against.

HOURLY_LINE_ACTIVITY_SQL = """
SELECT capture_date, capture_hour, line, count(DISTINCT vehicle_id) AS vehicles, count(*) AS pings,
       round(avg(speed_kmh), 2) AS avg_speed_kmh,
       count(*) FILTER (WHERE speed_category = 'Parado') AS stopped_pings
FROM silver GROUP BY ALL
"""

VEHICLE_DAILY_ACTIVITY_SQL = """
SELECT vehicle_id, capture_date, min(capture_timestamp) AS first_capture,
       max(capture_timestamp) AS last_capture, count(*) AS pings,
       count(DISTINCT line) AS lines_served, round(avg(speed_kmh), 2) AS avg_speed_kmh
FROM silver WHERE capture_date IS NOT NULL GROUP BY ALL
"""

ACTIVE_VEHICLES_PER_LINE_SQL = """
SELECT capture_date, line, count(DISTINCT vehicle_id) AS active_vehicles, count(*) AS pings
FROM silver GROUP BY ALL
"""

MEAN_SPEED_PER_PERIOD_SQL = """
SELECT period_of_day, round(avg(speed_kmh), 2) AS avg_speed_kmh, count(*) AS observations,
       count(speed_kmh) AS speed_observations
FROM silver GROUP BY ALL
"""

POSITION_HEATMAP_SQL = """
SELECT CAST(floor(round(latitude / 0.01, 6)) AS BIGINT) AS cell_lat,
       CAST(floor(round(longitude / 0.01, 6)) AS BIGINT) AS cell_lon,
       count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles, round(avg(speed_kmh), 2) AS avg_speed_kmh
FROM silver GROUP BY ALL
"""

LATEST_POSITION_SQL = """
SELECT vehicle_id, line, capture_timestamp, gps_timestamp, latitude, longitude, speed_kmh, speed_category
FROM silver WHERE capture_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY capture_timestamp DESC) = 1
"""

STALE_FIX_SUMMARY_SQL = """
SELECT capture_date, line, count(*) AS pings,
       count(*) FILTER (WHERE abs(trunc((epoch_us(capture_timestamp) - epoch_us(gps_timestamp)) / 60000000.0)) > 60) AS stale_pings,
       count(*) FILTER (WHERE gps_timestamp IS NULL) AS missing_fix,
       round(count(*) FILTER (WHERE abs(trunc((epoch_us(capture_timestamp) - epoch_us(gps_timestamp)) / 60000000.0)) > 60)
             / count(*) * 100, 2) AS stale_pct
FROM silver GROUP BY ALL
"""

REPEATED_FIX_SQL = """
WITH s AS (
  SELECT vehicle_id, capture_timestamp, gps_timestamp,
         coalesce(gps_timestamp = lag(gps_timestamp) OVER (PARTITION BY vehicle_id ORDER BY capture_timestamp), false) AS rep
  FROM silver WHERE capture_timestamp IS NOT NULL AND gps_timestamp IS NOT NULL
), r AS (
  SELECT *, sum(CASE WHEN rep THEN 0 ELSE 1 END) OVER (PARTITION BY vehicle_id ORDER BY capture_timestamp) AS run FROM s
), runs AS (
  SELECT vehicle_id, run, count(*) AS n, count(*) FILTER (WHERE rep) AS reps FROM r GROUP BY ALL
)
SELECT vehicle_id, CAST(sum(reps) AS BIGINT) AS repeats, CAST(sum(n) AS BIGINT) AS pings,
       max(n) AS longest_run
FROM runs GROUP BY vehicle_id HAVING sum(reps) > 0
"""

CLEANING_FUNNEL_SQL = """
WITH b AS (
  SELECT CAST(capture_timestamp AS DATE) AS capture_date, count(*) AS bronze_rows,
         count(*) FILTER (WHERE vehicle_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
                          AND latitude BETWEEN -23.0 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1) AS valid_rows
  FROM gps_pings GROUP BY ALL
), s AS (SELECT capture_date, count(*) AS silver_rows FROM silver GROUP BY ALL)
SELECT b.capture_date, bronze_rows, valid_rows, coalesce(silver_rows, 0) AS silver_rows,
       valid_rows - coalesce(silver_rows, 0) AS duplicates_removed,
       round(valid_rows / bronze_rows * 100, 2) AS valid_pct,
       CASE WHEN valid_rows > 0 THEN round((valid_rows - coalesce(silver_rows, 0)) / valid_rows * 100, 2) END AS duplicate_pct
FROM b LEFT JOIN s ON b.capture_date IS NOT DISTINCT FROM s.capture_date
"""

DUPLICATE_PINGS_SQL = """
SELECT vehicle_id, capture_timestamp, count(*) AS rows, count(DISTINCT timestamp_gps) AS distinct_fixes,
       max(timestamp_gps) AS kept_gps_timestamp
FROM gps_pings
WHERE vehicle_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN -23.0 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1
GROUP BY ALL HAVING count(*) >= 2
"""

BRONZE_PROFILE_SQL = """
SELECT count(*) AS total_rows, min(capture_timestamp) AS first_capture, max(capture_timestamp) AS last_capture
FROM gps_pings
"""

TEN_MINUTE_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, capture_timestamp) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, capture_timestamp) + INTERVAL 10 MINUTE AS window_end,
       count(DISTINCT capture_timestamp) AS captures, count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles
FROM gps_pings WHERE capture_timestamp IS NOT NULL GROUP BY ALL
"""

GOLD_REPORT_SORTED_BODY = """
SELECT date_partition, line, period_of_day, total_vehicles, total_observations, avg_speed_kmh,
       pct_vehicles_stopped
FROM gold ORDER BY date_partition DESC, line ASC NULLS FIRST, period_of_day ASC
"""


def over_silver(silver_sql: str, body: str) -> str:
    """Prefix ``body`` with a ``silver`` CTE, merging into its own WITH list."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH silver AS ({silver_sql}),\n{body[5:]}"
    return f"WITH silver AS ({silver_sql})\n{body}"

CHAIN_DISAGREEMENT_SQL = """
WITH f AS (
  SELECT coalesce(vehicle_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
                  AND latitude BETWEEN -23.0 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1, false) AS kept_a,
         coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                  AND line IS NOT NULL AND line <> '0', false) AS kept_b,
         CASE WHEN isnan(speed) THEN NULL ELSE speed END AS s, speed
  FROM gps_pings
)
SELECT kept_a, kept_b,
       CASE WHEN kept_a THEN CASE WHEN s = 0 THEN 'Parado' WHEN s > 0 AND s <= 20 THEN 'Lento'
            WHEN s > 20 AND s <= 50 THEN 'Normal' WHEN s > 50 THEN 'Rápido' ELSE 'Desconhecido' END END AS band_a,
       CASE WHEN kept_b THEN CASE WHEN speed = 0 THEN 'parado' WHEN speed < 20 THEN 'lento'
            WHEN speed < 40 THEN 'moderado' ELSE 'rapido' END END AS band_b,
       count(*) AS rows
FROM f GROUP BY ALL
"""

NEWEST_PINGS_SQL = """
SELECT * FROM gps_pings
ORDER BY capture_timestamp DESC NULLS LAST, vehicle_id ASC NULLS LAST, timestamp_gps DESC NULLS LAST,
         raw_data ASC NULLS FIRST, source_file ASC NULLS FIRST
LIMIT 10
"""

NEWEST_GOLD_ROWS_BODY = """
SELECT date_partition, line, period_of_day, total_vehicles, total_observations, avg_speed_kmh
FROM gold ORDER BY date_partition DESC, line ASC NULLS FIRST, period_of_day ASC LIMIT 10
"""

LAYER_ROW_COUNTS_BODY = """
SELECT 'bronze' AS layer, count(*) AS row_count FROM gps_pings
UNION ALL SELECT 'silver_a', count(*) FROM silver
UNION ALL SELECT 'silver_b', count(*) FROM silver_b
UNION ALL SELECT 'gold_a', count(*) FROM gold
UNION ALL SELECT 'gold_b', count(*) FROM gold_b
"""


def line_period_speed_profile(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Speed distribution per line and period of day over all silver A pings:
    pings, vehicles, mean and sample deviation, and approximate median and 90th
    percentile. The percentiles come from mergeable quantile sketches built
    map-side (rank error about 1/``accuracy``), so a busy line needs no sort."""
    s = F.col("speed_kmh")
    return silver.groupBy("line", "period_of_day").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.round(F.avg(s), 2).alias("avg_speed_kmh"),
        F.round(F.stddev_samp(s), 2).alias("stddev_speed_kmh"),
        F.percentile_approx(s, 0.5, accuracy).alias("p50_speed_kmh"),
        F.percentile_approx(s, 0.9, accuracy).alias("p90_speed_kmh"),
    )

# Gold lag in DuckDB SQL over ``silver`` (silver A) and ``line_metrics_prior``;
# ``{as_of}`` is a timestamp literal.
GOLD_LAG_SQL_BODY = """
SELECT s.capture_date AS date_partition, s.line, s.period_of_day, count(*) AS pending_rows,
       min(s.capture_timestamp) AS oldest_pending,
       CAST(trunc((epoch_us(TIMESTAMPTZ '{as_of}') - epoch_us(min(s.capture_timestamp))) / 1000000) AS BIGINT)
         AS lag_seconds
FROM silver s
LEFT JOIN (SELECT date_partition, line, period_of_day, max(processed_at) AS stored_at
           FROM line_metrics_prior GROUP BY ALL) g
  ON s.capture_date IS NOT DISTINCT FROM g.date_partition AND s.line IS NOT DISTINCT FROM g.line
 AND s.period_of_day IS NOT DISTINCT FROM g.period_of_day
WHERE g.stored_at IS NULL AND g.period_of_day IS NULL OR s.capture_timestamp > g.stored_at
GROUP BY ALL
HAVING min(s.capture_timestamp) < TIMESTAMPTZ '{as_of}' - INTERVAL 2 HOUR
"""

PINGS_SINCE_SQL_BODY = """
SELECT * EXCLUDE (row_hash) FROM silver
WHERE capture_date >= CAST(TIMESTAMPTZ '{as_of}' AS DATE) - 1
"""
