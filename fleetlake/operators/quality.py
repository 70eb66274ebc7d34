"""Data quality checks over silver A and gold A.

Each check maps a relation to its violating rows; no rows means a pass. The
row-level checks are plain predicates, so the suite counts all of them in a
single aggregation pass over silver (and one over gold) instead of one scan
per check; grouped checks (uniqueness, accepted values) count offending groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.telemetry import (
    BANDS_A, CITY_BOX, PERIODS_A, REGION_BOX, WORLD_BOX, count_where, whole_minutes_between,
)
from fleetlake.schemas import GOLD_A_KEY

SILVER_REQUIRED = ["vehicle_id", "capture_timestamp", "latitude", "longitude", "capture_date", "row_hash"]
GOLD_REQUIRED = ["date_partition", "line", "period_of_day", "total_vehicles", "total_observations",
                 "processed_at"]

# Inclusive ranges per (table, column); None leaves a side open.
SILVER_RANGES = {
    "latitude": (CITY_BOX.lat_min, CITY_BOX.lat_max),
    "longitude": (CITY_BOX.lon_min, CITY_BOX.lon_max),
    "speed_kmh": (0.0, 120.0),
}
GOLD_RANGES = {"total_vehicles": (0, None), "total_observations": (0, None)}

# Accepted label sets per (table, column).
SILVER_ACCEPTED = {
    "is_valid_location": [True],
    "speed_category": list(BANDS_A),
    "period_of_day": list(PERIODS_A),
}
GOLD_ACCEPTED = {"period_of_day": list(PERIODS_A)}

SPEED_ANOMALY_MAX = 80.0


# ---------------------------------------------------------------- predicates

def out_of_range(c: str, lo, hi) -> Column:
    """True when a non-NULL value lies outside [lo, hi]; NULL passes."""
    x = F.col(c)
    conds = []
    if lo is not None:
        conds.append(x < lo)
    if hi is not None:
        conds.append(x > hi)
    cond = conds[0]
    for extra in conds[1:]:
        cond = cond | extra
    return x.isNotNull() & cond


def not_accepted(c: str, values: list) -> Column:
    """True when a non-NULL value is outside ``values`` (exact comparison)."""
    return F.col(c).isNotNull() & ~F.col(c).isin(values)


def coordinate_violation(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Impossible, far outside the region, or exactly (0, 0). A condition on a
    NULL coordinate is unknown; NaN is outside every range."""
    la, lo = F.col(lat), F.col(lon)
    return (~la.between(WORLD_BOX.lat_min, WORLD_BOX.lat_max)
            | ~lo.between(WORLD_BOX.lon_min, WORLD_BOX.lon_max)
            | ~la.between(REGION_BOX.lat_min, REGION_BOX.lat_max)
            | ~lo.between(REGION_BOX.lon_min, REGION_BOX.lon_max)
            | ((la == 0) & (lo == 0)))


def speed_anomaly(speed: str = "speed_kmh", hi: float = SPEED_ANOMALY_MAX) -> Column:
    return (F.col(speed) < 0) | (F.col(speed) > hi)


def temporal_violation(as_of: Column, capture: str = "capture_timestamp",
                       gps: str = "gps_timestamp", max_minutes: int = 60) -> Column:
    """Captured over an hour after ``as_of`` or over 30 days before it, or the
    two clocks more than ``max_minutes`` whole minutes apart."""
    ts = F.col(capture)
    return ((ts > as_of + F.expr("INTERVAL '1' HOUR"))
            | (ts < as_of - F.expr("INTERVAL '30' DAY"))
            | (F.abs(whole_minutes_between(capture, gps)) > max_minutes))


def recent_cutoff(as_of: Column) -> Column:
    """Yesterday's UTC calendar date relative to ``as_of``."""
    return F.date_sub(F.to_date(as_of), 1)


# ----------------------------------------------------------- violating rows

def _explode_labels(df: DataFrame, label_conds: list[tuple[str, Column]], keep: list[str],
                    label: str = "column_name") -> DataFrame:
    """One output row per (input row, label) whose condition holds."""
    arr = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in label_conds]))
    return (df.select(*keep, arr.alias("_labels"))
              .where(F.size("_labels") > 0)
              .select(F.explode("_labels").alias(label), *keep))


def not_null_silver(silver: DataFrame) -> DataFrame:
    out = _explode_labels(silver, [(c, F.col(c).isNull()) for c in SILVER_REQUIRED],
                          ["vehicle_id", "capture_timestamp"])
    return out.select("column_name", "vehicle_id", "capture_timestamp")


def not_null_gold(gold: DataFrame) -> DataFrame:
    out = _explode_labels(gold, [(c, F.col(c).isNull()) for c in GOLD_REQUIRED], GOLD_A_KEY)
    return out.select("column_name", *GOLD_A_KEY)


def unique_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by two or more rows, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("n_records")).where("n_records > 1"))


def unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key combinations (NULL equal to NULL) held by two or more rows."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
              .where("n_records > 1"))


def accepted_values(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """(table_name, column_name, value, n_records) outside the accepted sets."""
    parts = []
    for table, df, spec in (("silver", silver, SILVER_ACCEPTED), ("gold", gold, GOLD_ACCEPTED)):
        for c, values in spec.items():
            parts.append(df.where(not_accepted(c, values))
                           .groupBy(F.col(c).cast("string").alias("value")).count()
                           .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                   "value", F.col("count").alias("n_records")))
    return _union_all(parts)


def value_ranges(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """(table_name, column_name, value) per offending (row, column)."""
    parts = []
    for table, df, spec in (("silver", silver, SILVER_RANGES), ("gold", gold, GOLD_RANGES)):
        conds = [(c, out_of_range(c, lo, hi)) for c, (lo, hi) in spec.items()]
        values = F.create_map(*[x for c in spec for x in (F.lit(c), F.col(c).cast("double"))])
        exploded = _explode_labels(df.select(*spec, values.alias("_values")), conds, ["_values"])
        parts.append(exploded.select(F.lit(table).alias("table_name"), "column_name",
                                     F.element_at("_values", F.col("column_name")).alias("value")))
    return _union_all(parts)


def vehicle_id_type(silver: DataFrame, spark) -> DataFrame:
    """One row when silver's vehicle_id is not a string column; depends on the schema only."""
    actual = silver.schema["vehicle_id"].dataType.simpleString()
    rows = [] if actual == "string" else [("vehicle_id", "string", actual)]
    return spark.createDataFrame(rows, "column_name string, expected_type string, actual_type string")


def coordinate_integrity(df: DataFrame) -> DataFrame:
    return df.where(coordinate_violation()).select("vehicle_id", "latitude", "longitude",
                                                   "capture_timestamp")


def speed_anomalies(silver: DataFrame) -> DataFrame:
    return silver.where(speed_anomaly()).select("vehicle_id", "line", "speed_kmh", "capture_timestamp")


def temporal_consistency(silver: DataFrame, as_of: Column) -> DataFrame:
    return silver.where(temporal_violation(as_of)).select("vehicle_id", "capture_timestamp",
                                                          "gps_timestamp")


def recent_data(silver: DataFrame, as_of: Column) -> DataFrame:
    """One row (records_count 0) when no silver row is dated yesterday or later."""
    return (silver.where(F.col("capture_date") >= recent_cutoff(as_of))
                  .agg(F.count(F.lit(1)).alias("records_count"))
                  .where("records_count = 0"))


# ------------------------------------------------------------ reconciliation

MISMATCH_VEHICLES = "Vehicle count mismatch"
MISMATCH_OBSERVATIONS = "Observation count mismatch"
MISMATCH_SPEED = "Average speed mismatch"
MISSING_IN_GOLD = "Missing in gold"
MISSING_IN_SILVER = "Missing in silver"


def silver_group_totals(silver: DataFrame) -> DataFrame:
    """Distinct vehicles, rows and unrounded mean speed per gold A key."""
    return silver.groupBy(F.col("capture_date").alias("date_partition"), "line", "period_of_day").agg(
        F.count_distinct("vehicle_id").alias("s_vehicles"),
        F.count(F.lit(1)).alias("s_observations"),
        F.avg("speed_kmh").alias("s_avg_speed"),
    )


def _mismatches(speed_tolerance: float) -> list[Column]:
    return [
        F.when(F.col("s_vehicles") != F.col("g_vehicles"), F.lit(MISMATCH_VEHICLES)),
        F.when(F.col("s_observations") != F.col("g_observations"), F.lit(MISMATCH_OBSERVATIONS)),
        F.when(F.abs(F.col("s_avg_speed") - F.col("g_avg_speed")) > speed_tolerance, F.lit(MISMATCH_SPEED)),
    ]


def _gold_totals(gold: DataFrame) -> DataFrame:
    return gold.select(*GOLD_A_KEY, F.col("total_vehicles").alias("g_vehicles"),
                       F.col("total_observations").alias("g_observations"),
                       F.col("avg_speed_kmh").alias("g_avg_speed"))


def gold_reconciliation(silver: DataFrame, gold: DataFrame, test_date: Column,
                        speed_tolerance: float = 0.1, totals: DataFrame | None = None) -> DataFrame:
    """Recompute one day's silver groups and report where gold disagrees.
    ``totals`` gives the groups where they are known already.

    Inner join on line and period: NULL lines and one-sided groups drop out.
    Both sides are filtered to the day before the join, so only one day's
    groups are shuffled.
    """
    if totals is None:
        totals = silver_group_totals(silver.where(F.col("capture_date") == test_date))
    s = totals.where(F.col("date_partition") == test_date).select(
        F.col("line").alias("s_line"), F.col("period_of_day").alias("s_period"),
        "s_vehicles", "s_observations", "s_avg_speed")
    g = _gold_totals(gold.where(F.col("date_partition") == test_date)).select(
        F.col("line").alias("g_line"), F.col("period_of_day").alias("g_period"),
        "g_vehicles", "g_observations", "g_avg_speed")
    j = s.join(g, (F.col("s_line") == F.col("g_line")) & (F.col("s_period") == F.col("g_period")), "inner")
    errors = F.array_compact(F.array(*_mismatches(speed_tolerance)))
    return j.select(test_date.alias("test_date"), F.col("s_line").alias("line"),
                    F.col("s_period").alias("period_of_day"), F.explode(errors).alias("error_type"))


def gold_reconciliation_strict(silver: DataFrame, gold: DataFrame,
                               speed_tolerance: float = 0.1) -> DataFrame:
    """All dates; NULL-safe full outer join, also reporting one-sided groups."""
    s = silver_group_totals(silver).select(
        *[F.col(k).alias(f"s_{k}") for k in GOLD_A_KEY], "s_vehicles", "s_observations", "s_avg_speed",
        F.lit(True).alias("_s"))
    g = _gold_totals(gold).select(
        *[F.col(k).alias(f"g_{k}") for k in GOLD_A_KEY], "g_vehicles", "g_observations", "g_avg_speed",
        F.lit(True).alias("_g"))
    cond = [F.col(f"s_{k}").eqNullSafe(F.col(f"g_{k}")) for k in GOLD_A_KEY]
    j = s.join(g, cond, "full_outer")
    key = [F.coalesce(F.col(f"s_{k}"), F.col(f"g_{k}")) for k in GOLD_A_KEY]
    errors = (F.when(F.col("_g").isNull(), F.array(F.lit(MISSING_IN_GOLD)))
              .when(F.col("_s").isNull(), F.array(F.lit(MISSING_IN_SILVER)))
              .otherwise(F.array_compact(F.array(*_mismatches(speed_tolerance)))))
    return j.select(key[0].alias("test_date"), key[1].alias("line"), key[2].alias("period_of_day"),
                    F.explode(errors).alias("error_type"))


# --------------------------------------------------------------- the suite

def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_row_predicates(as_of: Column) -> dict[str, Column]:
    """Every row-level silver check as a predicate, keyed by check name."""
    preds = {f"not_null_{c}": F.col(c).isNull() for c in SILVER_REQUIRED}
    preds.update({f"range_{c}": out_of_range(c, lo, hi) for c, (lo, hi) in SILVER_RANGES.items()})
    preds.update({f"accepted_{c}": not_accepted(c, v) for c, v in SILVER_ACCEPTED.items()})
    preds["coordinate_integrity"] = coordinate_violation()
    preds["speed_anomalies"] = speed_anomaly()
    preds["temporal_consistency"] = temporal_violation(as_of)
    return preds


def gold_row_predicates() -> dict[str, Column]:
    preds = {f"not_null_{c}": F.col(c).isNull() for c in GOLD_REQUIRED}
    preds.update({f"accepted_{c}": not_accepted(c, v) for c, v in GOLD_ACCEPTED.items()})
    preds.update({f"range_{c}": out_of_range(c, lo, hi) for c, (lo, hi) in GOLD_RANGES.items()})
    return preds


def row_counts(preds: dict[str, Column]) -> list[Column]:
    """Offending rows of every check, as one aggregate without distinct counts."""
    return [count_where(pred).alias(name) for name, pred in preds.items()]


def silver_row_counts(as_of: Column) -> list[Column]:
    """What one pass over silver, such as its write, can count: the offending
    rows of every row check, and the rows that prove silver fresh."""
    return [*row_counts(silver_row_predicates(as_of)), count_where(F.col("capture_date") >= recent_cutoff(as_of)).alias("recent_rows")]


def failures_from_counts(rows: DataFrame, preds: dict[str, Column], counts: dict[str, int], table: str) -> DataFrame:
    """(check_name, table_name, failures). Accepted-value checks count distinct
    values, looked up only where there are offending rows."""
    plain = {name: n for name, n in counts.items() if not (name.startswith("accepted_") and n)}
    found = rows.sparkSession.createDataFrame([(name, table, n) for name, n in plain.items()], "check_name string, table_name string, failures bigint")
    for name in counts.keys() - plain.keys():
        values = rows.where(preds[name]).select(F.col(name[len("accepted_"):]).cast("string").alias("value"))
        found = found.unionByName(values.agg(F.count_distinct("value").alias("failures"))
                                  .select(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), "failures"))
    return found


def check_summary(silver: DataFrame, gold: DataFrame, as_of: Column, spark, silver_counts: dict[str, int],
                  totals: DataFrame | None = None) -> DataFrame:
    """(check_name, table_name, failures, status) for all 29 checks.

    ``silver_counts`` holds the values of ``silver_row_counts`` over silver.
    Gold's row checks cost one pass; the remaining grouped checks are small
    aggregations whose single-row results are unioned. ``totals`` are silver's
    group totals where they are known already.
    """
    silver_counts = dict(silver_counts)
    silver_counts["recent_data"] = int(silver_counts.pop("recent_rows") == 0)
    gold_counts = gold.agg(*row_counts(gold_row_predicates())).first().asDict()
    type_fail = 0 if silver.schema["vehicle_id"].dataType.simpleString() == "string" else 1
    extra = [
        unique_values(silver, "row_hash").agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("unique_row_hash").alias("check_name"), F.lit("silver").alias("table_name"), "failures"),
        spark.range(1).select(F.lit("type_vehicle_id").alias("check_name"), F.lit("silver").alias("table_name"),
                              F.lit(type_fail).cast("long").alias("failures")),
        unique_combination(gold, GOLD_A_KEY).agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("unique_gold_key").alias("check_name"), F.lit("gold").alias("table_name"), "failures"),
        gold_reconciliation(silver, gold, F.to_date(as_of), totals=totals).agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("aggregation_integrity").alias("check_name"), F.lit("gold").alias("table_name"), "failures"),
    ]
    allc = _union_all([failures_from_counts(silver, silver_row_predicates(as_of), silver_counts, "silver"),
                       failures_from_counts(gold, gold_row_predicates(), gold_counts, "gold"), *extra])
    return allc.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("warn"))


def violations(check_name: str, table_name: str, silver: DataFrame, gold: DataFrame,
               as_of: Column, spark, totals: DataFrame | None = None) -> DataFrame:
    """The offending rows of one check of the suite."""
    if table_name == "silver":
        if check_name == "unique_row_hash":
            return unique_values(silver, "row_hash")
        if check_name == "type_vehicle_id":
            return vehicle_id_type(silver, spark)
        if check_name == "recent_data":
            return recent_data(silver, as_of)
        if check_name.startswith("accepted_"):
            c = check_name[len("accepted_"):]
            return accepted_values(silver, gold).where((F.col("table_name") == "silver")
                                                       & (F.col("column_name") == c))
        return silver.where(silver_row_predicates(as_of)[check_name])
    if check_name == "unique_gold_key":
        return unique_combination(gold, GOLD_A_KEY)
    if check_name == "aggregation_integrity":
        return gold_reconciliation(silver, gold, F.to_date(as_of), totals=totals)
    if check_name.startswith("accepted_"):
        c = check_name[len("accepted_"):]
        return accepted_values(silver, gold).where((F.col("table_name") == "gold")
                                                   & (F.col("column_name") == c))
    return gold.where(gold_row_predicates()[check_name])


# ---------------------------------------------------------------- DuckDB SQL
# Several checks stated in DuckDB SQL over a ``silver`` relation (silver A) or
# the stored tables, to test the DataFrame versions against.

NOT_NULL_SILVER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, vehicle_id, capture_timestamp FROM silver WHERE {c} IS NULL"
    for c in SILVER_REQUIRED)

SPEED_ANOMALIES_SQL = """
SELECT vehicle_id, line, speed_kmh, capture_timestamp FROM silver WHERE speed_kmh < 0 OR speed_kmh > 80
"""

COORDINATE_INTEGRITY_BRONZE_SQL = """
SELECT vehicle_id, latitude, longitude, capture_timestamp FROM gps_pings
WHERE latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
   OR latitude NOT BETWEEN -24 AND -22 OR longitude NOT BETWEEN -44 AND -42
   OR (latitude = 0 AND longitude = 0)
"""

UNIQUE_ROW_HASH_SQL = """
SELECT row_hash, count(*) AS n_records FROM silver WHERE row_hash IS NOT NULL
GROUP BY row_hash HAVING count(*) > 1
"""

UNIQUE_GOLD_KEY_SQL = """
SELECT date_partition, line, period_of_day, count(*) AS n_records FROM line_metrics_prior
GROUP BY ALL HAVING count(*) > 1
"""

GOLD_RECONCILIATION_STRICT_SQL = """
WITH s AS (
  SELECT capture_date AS d, line, period_of_day AS p, count(DISTINCT vehicle_id) AS sv, count(*) AS so,
         avg(speed_kmh) AS sa FROM silver GROUP BY ALL
), g AS (
  SELECT date_partition AS d, line, period_of_day AS p, total_vehicles AS gv, total_observations AS go,
         avg_speed_kmh AS ga FROM line_metrics_prior
), j AS (
  SELECT coalesce(s.d, g.d) AS test_date, coalesce(s.line, g.line) AS line, coalesce(s.p, g.p) AS period_of_day,
         s.so IS NOT NULL AS has_s, g.go IS NOT NULL AS has_g, sv, gv, so, go, sa, ga
  FROM s FULL OUTER JOIN g ON s.d IS NOT DISTINCT FROM g.d AND s.line IS NOT DISTINCT FROM g.line
                          AND s.p IS NOT DISTINCT FROM g.p
)
SELECT test_date, line, period_of_day, 'Missing in gold' AS error_type FROM j WHERE NOT has_g
UNION ALL SELECT test_date, line, period_of_day, 'Missing in silver' FROM j WHERE NOT has_s
UNION ALL SELECT test_date, line, period_of_day, 'Vehicle count mismatch' FROM j WHERE has_s AND has_g AND sv <> gv
UNION ALL SELECT test_date, line, period_of_day, 'Observation count mismatch' FROM j WHERE has_s AND has_g AND so <> go
UNION ALL SELECT test_date, line, period_of_day, 'Average speed mismatch' FROM j WHERE has_s AND has_g AND abs(sa - ga) > 0.1
"""

NOT_NULL_GOLD_SQL_BODY = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, date_partition, line, period_of_day FROM gold WHERE {c} IS NULL"
    for c in GOLD_REQUIRED)

VALUE_RANGES_SQL_BODY = """
SELECT 'silver' AS table_name, 'latitude' AS column_name, latitude AS value FROM silver
 WHERE latitude < -23.0 OR latitude > -22.7
UNION ALL SELECT 'silver', 'longitude', longitude FROM silver WHERE longitude < -43.8 OR longitude > -43.1
UNION ALL SELECT 'silver', 'speed_kmh', speed_kmh FROM silver WHERE speed_kmh < 0 OR speed_kmh > 120
UNION ALL SELECT 'gold', 'total_vehicles', CAST(total_vehicles AS DOUBLE) FROM gold WHERE total_vehicles < 0
UNION ALL SELECT 'gold', 'total_observations', CAST(total_observations AS DOUBLE) FROM gold WHERE total_observations < 0
"""

ACCEPTED_VALUES_SQL_BODY = """
SELECT 'silver' AS table_name, 'is_valid_location' AS column_name, CAST(is_valid_location AS VARCHAR) AS value,
       count(*) AS n_records FROM silver WHERE NOT is_valid_location GROUP BY ALL
UNION ALL SELECT 'silver', 'speed_category', speed_category, count(*) FROM silver
 WHERE speed_category NOT IN ('Parado', 'Lento', 'Normal', 'Rápido', 'Desconhecido') GROUP BY ALL
UNION ALL SELECT 'silver', 'period_of_day', period_of_day, count(*) FROM silver
 WHERE period_of_day NOT IN ('Manhã', 'Tarde', 'Noite', 'Madrugada') GROUP BY ALL
UNION ALL SELECT 'gold', 'period_of_day', period_of_day, count(*) FROM gold
 WHERE period_of_day NOT IN ('Manhã', 'Tarde', 'Noite', 'Madrugada') GROUP BY ALL
"""

COORDINATE_INTEGRITY_SQL = COORDINATE_INTEGRITY_BRONZE_SQL.replace("FROM gps_pings", "FROM silver")


# ------------------------------------------------------- chain B checks
# Chain B is published without checks; these apply the same check shapes with
# chain B's rules, plus consistency of gold B's counts with silver B.

SILVER_B_REQUIRED = ["timestamp", "vehicle_id", "line", "latitude", "longitude", "record_hash"]
SILVER_B_RANGES = {"latitude": (-90.0, 90.0), "longitude": (-180.0, 180.0), "speed_kmh": (0.0, 120.0)}
GOLD_B_REQUIRED = ["linha", "total_veiculos", "total_registros", "processado_em"]


def silver_b_row_predicates() -> dict[str, Column]:
    from fleetlake.functions.telemetry import BANDS_B, PERIODS_B
    preds = {f"not_null_{c}": F.col(c).isNull() for c in SILVER_B_REQUIRED}
    preds.update({f"range_{c}": out_of_range(c, lo, hi) for c, (lo, hi) in SILVER_B_RANGES.items()})
    preds["accepted_speed_category"] = not_accepted("speed_category", list(BANDS_B))
    preds["accepted_period_of_day"] = not_accepted("period_of_day", list(PERIODS_B))
    preds["line_assigned"] = F.col("line") == "0"
    preds["speed_anomalies"] = speed_anomaly() | F.isnan("speed_kmh")
    return preds


def gold_b_row_predicates() -> dict[str, Column]:
    bands = F.col("veiculos_parados") + F.col("veiculos_lentos") + F.col("veiculos_moderados") \
        + F.col("veiculos_rapidos")
    periods = F.col("registros_manha") + F.col("registros_tarde") + F.col("registros_noite") \
        + F.col("registros_madrugada")
    preds = {f"not_null_{c}": F.col(c).isNull() for c in GOLD_B_REQUIRED}
    preds["range_total_registros"] = out_of_range("total_registros", 0, None)
    preds["band_totals"] = bands != F.col("total_registros")
    preds["period_totals"] = periods != F.col("total_registros")
    preds["direction_totals"] = (F.col("registros_ida") + F.col("registros_volta")) > F.col("total_registros")
    return preds


def chain_b_check_summary(silver_b: DataFrame, gold_b: DataFrame) -> DataFrame:
    """(check_name, table_name, failures, status) for chain B: one aggregation
    pass per table plus gold B's key uniqueness and its row total against
    silver B."""
    rows = [failures_from_counts(df, preds, df.agg(*row_counts(preds)).first().asDict(), table)
            for df, preds, table in ((silver_b, silver_b_row_predicates(), "silver"), (gold_b, gold_b_row_predicates(), "gold"))]
    unique = (unique_combination(gold_b, ["linha"]).agg(F.count(F.lit(1)).alias("failures"))
              .select(F.lit("unique_linha").alias("check_name"), F.lit("gold").alias("table_name"), "failures"))
    # Silver B's row count minus gold B's row total: zero when they agree.
    diff = (silver_b.agg(F.count(F.lit(1)).alias("_d"))
            .unionByName(gold_b.agg((-F.coalesce(F.sum("total_registros"), F.lit(0))).alias("_d")))
            .agg(F.sum("_d").alias("_d")))
    totals = diff.select(F.lit("rows_reconcile").alias("check_name"), F.lit("gold").alias("table_name"),
                         F.when(F.col("_d") != 0, 1).otherwise(0).cast("long").alias("failures"))
    out = _union_all([*rows, unique, totals])
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("warn"))

# Checks that depend on ``{as_of}`` (a timestamp literal), in DuckDB SQL over ``silver``.
TEMPORAL_CONSISTENCY_SQL_BODY = """
SELECT vehicle_id, capture_timestamp, gps_timestamp FROM silver
WHERE capture_timestamp > TIMESTAMPTZ '{as_of}' + INTERVAL 1 HOUR
   OR capture_timestamp < TIMESTAMPTZ '{as_of}' - INTERVAL 30 DAY
   OR abs(trunc((epoch_us(capture_timestamp) - epoch_us(gps_timestamp)) / 60000000)) > 60
"""

RECENT_DATA_SQL_BODY = """
SELECT count(*) AS records_count FROM silver
WHERE capture_date >= CAST(TIMESTAMPTZ '{as_of}' AS DATE) - 1
HAVING count(*) = 0
"""

# One day's reconciliation in DuckDB SQL over ``silver`` and
# ``line_metrics_prior``; ``{test_date}`` is a date expression.
GOLD_RECONCILIATION_SQL_BODY = """
WITH s AS (
  SELECT line, period_of_day, count(DISTINCT vehicle_id) AS sv, count(*) AS so, avg(speed_kmh) AS sa
  FROM silver WHERE capture_date = {test_date} GROUP BY ALL
), g AS (
  SELECT line, period_of_day, total_vehicles AS gv, total_observations AS go, avg_speed_kmh AS ga
  FROM line_metrics_prior WHERE date_partition = {test_date}
), j AS (
  SELECT s.line, s.period_of_day, sv, gv, so, go, sa, ga FROM s JOIN g
    ON s.line = g.line AND s.period_of_day = g.period_of_day
)
SELECT {test_date} AS test_date, line, period_of_day, 'Vehicle count mismatch' AS error_type FROM j WHERE sv <> gv
UNION ALL SELECT {test_date}, line, period_of_day, 'Observation count mismatch' FROM j WHERE so <> go
UNION ALL SELECT {test_date}, line, period_of_day, 'Average speed mismatch' FROM j WHERE abs(sa - ga) > 0.1
"""


def at_run_time(body: str) -> str:
    """A check's SQL with its time parameters set to the run's time."""
    return (body.replace("TIMESTAMPTZ '{as_of}'", "current_timestamp")
                .replace("{test_date}", "current_date"))
