from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import reports as r
from fleetlake.operators.clean import SILVER_A_SQL
from fleetlake.plans import reports as jobs
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


ORACLES = {
    "hourly_line_activity": (r.HOURLY_LINE_ACTIVITY_SQL, 0.0100001),
    "vehicle_daily_activity": (r.VEHICLE_DAILY_ACTIVITY_SQL, 0.0100001),
    "active_vehicles_per_line": (r.ACTIVE_VEHICLES_PER_LINE_SQL, 0),
    "mean_speed_per_period": (r.MEAN_SPEED_PER_PERIOD_SQL, 0.0100001),
    "position_heatmap": (r.POSITION_HEATMAP_SQL, 0.0100001),
    "latest_position_per_vehicle": (r.LATEST_POSITION_SQL, 0),
    "stale_fix_summary": (r.STALE_FIX_SUMMARY_SQL, 0),
    "repeated_fix_report": (r.REPEATED_FIX_SQL, 0),
    "cleaning_funnel": (r.CLEANING_FUNNEL_SQL, 0),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_report_matches_sql(spark, sf_small, con, name):
    sql, tol = ORACLES[name]
    assert_same_rows(getattr(jobs, name)(spark, sf_small), con, r.over_silver(SILVER_A_SQL, sql),
                     abs_tol=tol or 1e-9)


@pytest.mark.parametrize("name,sql", [
    ("duplicate_pings_report", r.DUPLICATE_PINGS_SQL),
    ("bronze_profile", r.BRONZE_PROFILE_SQL),
    ("ten_minute_windows", r.TEN_MINUTE_WINDOWS_SQL),
])
def test_bronze_report_matches_sql(spark, sf_small, con, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_small), con, sql)


def test_repeated_fixes_across_midnight(spark):
    # Made-up pings of two vehicles; v1's frozen fix runs across midnight.
    t0 = datetime(2025, 10, 27, 23, 57)
    fixes = [1, 2, 2, 2, 2, 2, 3, 3]
    rows = [("v1", t0 + timedelta(minutes=i), datetime(2025, 1, 1) + timedelta(seconds=f))
            for i, f in enumerate(fixes)]
    rows += [("v2", t0 + timedelta(minutes=i), datetime(2025, 1, 1) + timedelta(seconds=i)) for i in range(4)]
    rows += [("v3", t0, datetime(2025, 1, 1)), ("v3", t0 + timedelta(days=2), datetime(2025, 1, 1))]
    silver = spark.createDataFrame(rows, "vehicle_id string, capture_timestamp timestamp, gps_timestamp timestamp")
    got = {x.vehicle_id: (x.repeats, x.pings, x.longest_run) for x in r.repeated_fix_report(silver).collect()}
    assert got == {"v1": (5, 8, 5), "v3": (1, 2, 2)}


def test_top_k_orders(spark, sf_small):
    rows = jobs.newest_pings(spark, sf_small).collect()
    assert len(rows) == 10
    assert all(a.capture_timestamp >= b.capture_timestamp for a, b in zip(rows, rows[1:]))
    report = jobs.gold_report_sorted(spark, sf_small).collect()
    keys = [(x.date_partition, x.line, x.period_of_day) for x in report]

    def order(k):
        day, line, period = k
        return (day is None, -(day.toordinal() if day else 0), line is not None, line or "", period)
    assert keys == sorted(keys, key=order)
    assert jobs.bronze_preview(spark, sf_small).count() == 100


def test_approx_fleet_within_bound(spark, sf_small):
    exact = jobs.active_vehicles_per_line(spark, sf_small)
    approx = jobs.approx_fleet_size_per_line_day(spark, sf_small)
    j = exact.join(approx, [exact.capture_date.eqNullSafe(approx.capture_date),
                            exact.line.eqNullSafe(approx.line)])
    bad = j.where(F.abs(F.col("approx_vehicles") - F.col("active_vehicles"))
                  > F.greatest(F.col("active_vehicles") * 0.05, F.lit(1.0)))
    assert bad.count() == 0 and j.count() == exact.count()


def test_speed_profile_percentiles_rank_correctly(spark, sf_small):
    import math
    from collections import defaultdict
    from fleetlake.plans import layers
    speeds = defaultdict(list)
    for row in layers.silver_a(spark, sf_small).select("line", "period_of_day", "speed_kmh").collect():
        if row.speed_kmh is not None:
            speeds[(row.line, row.period_of_day)].append(row.speed_kmh)
    prof = jobs.line_period_speed_profile(spark, sf_small).collect()
    assert len(prof) == len({(r.line, r.period_of_day) for r in prof})
    for r in prof:
        xs = sorted(speeds.get((r.line, r.period_of_day), []))
        if not xs:
            assert r.p50_speed_kmh is None
            continue
        for p, v in ((0.5, r.p50_speed_kmh), (0.9, r.p90_speed_kmh)):
            below = sum(x < v for x in xs)
            at_most = sum(x <= v for x in xs)
            assert v in xs and below <= math.ceil(p * len(xs)) <= at_most, (r, p)
