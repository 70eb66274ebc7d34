from datetime import datetime, timezone

from pyspark.sql import functions as F

from fleetlake.operators import quality as q
from fleetlake.operators.clean import clean_chain_a
from fleetlake.operators.metrics import line_metrics
from fleetlake.plans.checks import run_check_suite
from tests.fixtures import boundary_bronze

AS_OF = datetime(2025, 10, 27, 23, 59, 59, tzinfo=timezone.utc)


def _layers(spark):
    silver = clean_chain_a(boundary_bronze(spark))
    return silver, line_metrics(silver)


def _names(df, col="placa"):
    return sorted(r[0] for r in df.collect())


def test_row_checks_fire_on_boundary_rows(spark):
    silver, gold = _layers(spark)
    when = F.lit(AS_OF).cast("timestamp")
    assert q.not_null_gold(gold).select("column_name", "line").collect() == [("line", None)]
    assert sorted(r.speed_kmh for r in q.speed_anomalies(silver).collect()) == [-1.0, 121.0]
    ranges = q.value_ranges(silver, gold).collect()
    assert sorted((r.table_name, r.column_name, r.value) for r in ranges) == [
        ("silver", "speed_kmh", -1.0), ("silver", "speed_kmh", 121.0)]
    temporal = q.temporal_consistency(silver, when).collect()
    assert [(r.vehicle_id, r.capture_timestamp.hour) for r in temporal] == [("v2", 6)]
    assert q.recent_data(silver, when).count() == 0
    late = F.lit(datetime(2025, 10, 29, tzinfo=timezone.utc)).cast("timestamp")
    assert q.recent_data(silver, late).collect()[0].records_count == 0
    assert q.coordinate_integrity(silver).count() == 0
    bronze_hits = q.coordinate_integrity(boundary_bronze(spark)).collect()
    assert sorted((r.latitude, r.longitude) for r in bronze_hits) == [(0.0, 0.0), (95.0, -43.2)]
    assert q.accepted_values(silver, gold).count() == 0
    assert q.unique_values(silver, "row_hash").count() == 0


def test_reconciliation_reports_changed_gold(spark):
    silver, gold = _layers(spark)
    day = F.lit("2025-10-27").cast("date")
    assert q.gold_reconciliation(silver, gold, day).count() == 0
    bumped = (gold.withColumn("total_vehicles", F.col("total_vehicles") + 1)
                  .withColumn("total_observations", F.col("total_observations") + 1)
                  .withColumn("avg_speed_kmh", F.col("avg_speed_kmh") + 0.2))
    bad = bumped.where(F.col("line") == "22").unionByName(gold.where(F.col("line") != "22")) \
        .unionByName(gold.where(F.col("line").isNull()))
    got = q.gold_reconciliation(silver, bad, day).collect()
    assert sorted(r.error_type for r in got) == [
        "Average speed mismatch", "Observation count mismatch", "Vehicle count mismatch"]
    strict = q.gold_reconciliation_strict(silver, gold.where(~F.col("line").eqNullSafe("35"))).collect()
    assert [(r.line, r.error_type) for r in strict] == [("35", "Missing in gold")]
    # Gold keeps the NULL line too in strict mode: dropping it is reported.
    strict = q.gold_reconciliation_strict(silver, gold.where(F.col("line").isNotNull())).collect()
    assert [(r.line, r.error_type) for r in strict] == [(None, "Missing in gold")]


def test_suite_summarises_29_checks(spark, tmp_path):
    silver, gold = _layers(spark)
    out = run_check_suite(spark, silver, gold, AS_OF, str(tmp_path / "failures"))
    rows = {(r.check_name, r.table_name): r for r in out.collect()}
    assert len(rows) == 29
    failing = sorted(k for k, r in rows.items() if r.status == "warn")
    assert failing == [("not_null_line", "gold"), ("range_speed_kmh", "silver"),
                       ("speed_anomalies", "silver"), ("temporal_consistency", "silver")]
    assert rows[("range_speed_kmh", "silver")].failures == 2
    stored = spark.read.parquet(str(tmp_path / "failures" / "silver_speed_anomalies"))
    assert stored.count() == 2


def test_chain_b_checks_on_boundary_rows(spark):
    from fleetlake.operators.clean import enrich_chain_b
    from fleetlake.operators.metrics import line_summary
    silver = enrich_chain_b(boundary_bronze(spark))
    rows = {(r.check_name, r.table_name): r.failures
            for r in q.chain_b_check_summary(silver, line_summary(silver)).collect()}
    failing = {k: v for k, v in rows.items() if v}
    # r14 has no id (so no hash), r11 is at -1 km/h, r14 at 81 km/h.
    assert failing == {("not_null_vehicle_id", "silver"): 1, ("not_null_record_hash", "silver"): 1,
                       ("range_speed_kmh", "silver"): 1, ("speed_anomalies", "silver"): 2}
    assert rows[("rows_reconcile", "gold")] == 0 and rows[("band_totals", "gold")] == 0
    broken = line_summary(silver).withColumn("total_registros", F.col("total_registros") + 1)
    bad = {r.check_name: r.failures for r in q.chain_b_check_summary(silver, broken).collect()}
    assert bad["band_totals"] == 3 and bad["period_totals"] == 3 and bad["rows_reconcile"] == 1
