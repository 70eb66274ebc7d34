"""Trips, bunching and service gaps against plain loops over the same pings."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import service
from fleetlake.schemas import BRONZE_TABLE_DDL
from fleetlake.sources.tables import bronze
from tests.fixtures import DAY


def km(a, b):
    (la, lo), (lb, lp) = [tuple(map(math.radians, (x.latitude, x.longitude))) for x in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def made_up(spark, rows):
    """Bronze pings invented for the test: (minute, vehicle, line, direction, latitude)."""
    full = [(DAY + timedelta(minutes=m), v, line, lat, -43.3, 1.0, 0, "p", way, "t", str(i), "f")
            for i, (m, v, line, way, lat) in enumerate(rows)]
    return spark.createDataFrame(full, BRONZE_TABLE_DDL)


@pytest.fixture(scope="module")
def tracked(spark, sf_small):
    return service.tracked_pings(bronze(spark, sf_small)).cache()


def test_trips_equal_a_plain_loop(tracked):
    by_vehicle = defaultdict(list)
    for p in tracked.collect():
        by_vehicle[p.vehicle_id].append(p)
    want = {}
    for vehicle, pings in by_vehicle.items():
        trips = []
        for p in sorted(pings, key=lambda p: p.capture_timestamp):
            last = trips[-1][-1] if trips else None
            if (last is None or (last.line, last.direction) != (p.line, p.direction)
                    or p.capture_timestamp - last.capture_timestamp > timedelta(minutes=5)):
                trips.append([])
            trips[-1].append(p)
        for t in trips:
            if len(t) > 1:
                want[vehicle, t[0].capture_timestamp] = (t[0].line, t[0].direction, t[-1].capture_timestamp, len(t),
                                                         pytest.approx(sum(map(km, t, t[1:])), abs=1e-9))
    got = {(r.vehicle_id, r.started_at): (r.line, r.direction, r.ended_at, r.pings, r.distance_km)
           for r in service.vehicle_trips(tracked).collect()}
    assert got == want and want


def test_trips_go_on_over_several_midnights(spark):
    rows = [(m, "v", " 22a", "IDA ", -22.9) for m in range(1400, 4400, 4)]
    # A short trip between two of the same kind keeps them apart, on a single day.
    rows += [(0, "w", "22", "ida", -22.9), (1, "w", "22", "ida", -22.9), (2, "w", "22", "volta", -22.9),
             (3, "w", "22", "ida", -22.9), (4, "w", "22", "ida", -22.9)]
    got = service.vehicle_trips(service.tracked_pings(made_up(spark, rows))).collect()
    assert sorted((r.vehicle_id, r.line, r.direction, r.pings) for r in got) == [
        ("v", "22A", "ida", 750), ("w", "22", "ida", 2), ("w", "22", "ida", 2)]


def bunched_by_pairs(pings):
    groups, want = defaultdict(list), defaultdict(lambda: [0, 0])
    for p in pings:
        groups[p.capture_timestamp, p.line, p.direction].append(p)
    for (time, line, way), group in groups.items():
        for p in group:
            count = want[time.date(), time.hour, line, way]
            count[0] += 1
            count[1] += any(o is not p and km(p, o) <= 0.2 for o in group)
    return dict(want)


def test_bunched_buses_equal_all_pairs(spark, tracked):
    # The city's pings, then the same drawn together so that many are near.
    close = tracked.withColumn("latitude", -22.9 + (F.col("latitude") + 22.9) / 20).withColumn(
        "longitude", -43.3 + (F.col("longitude") + 43.3) / 20)
    for pings in (tracked, close):
        got = {(r.capture_date, r.capture_hour, r.line, r.direction): [r.pings, r.bunched_pings]
               for r in service.bunched_buses(pings).collect()}
        assert got == bunched_by_pairs(pings.collect())
    assert sum(b for _, b in got.values()) > 0


def test_service_gaps_count_captures_not_time(spark):
    rows = [(m, "v", "0", None, -22.9) for m in (*range(10), *range(2000, 2010))]
    rows += [(m, "w", line, "ida", -22.9) for m, line in [(0, "22"), (1, "22 "), (7, "22"), (2001, "22"), (2, "x"), (7, "X"), (7, "X")]]
    got = {(r.line, r.gap_start.minute, r.missed_captures) for r in service.line_service_gaps(made_up(spark, rows)).collect()}
    assert got == {("22", 1, 5)}
