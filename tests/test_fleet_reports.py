"""Routes, travel times, the fleet register and figures that need a second look,
against plain loops over the same rows."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import figures, register, routes, service
from fleetlake.operators.clean import clean_chain_a
from fleetlake.operators.feeds import feed_field_profile
from fleetlake.plans.layers import gold_a, silver_a
from fleetlake.schemas import BRONZE_TABLE_DDL
from fleetlake.sources.tables import bronze, read_table


def cell_of(p):
    return math.floor(round(p.latitude / 0.01, 6)), math.floor(round(p.longitude / 0.01, 6))


def at_least(values, share):
    """The smallest value that at least ``share`` of the values don't exceed."""
    values = sorted(values)
    return values[math.ceil(share * len(values)) - 1]


def period(hour):
    return ["Madrugada", "Manhã", "Tarde", "Noite"][hour // 6]


def test_off_route_vehicles_equal_a_plain_loop(spark, sf_tiny):
    # Positions drawn together, so that lines have routes and some pings lie on them.
    silver = silver_a(spark, sf_tiny).withColumn("latitude", -22.9 + (F.col("latitude") + 22.9) / 8).withColumn(
        "longitude", -43.3 + (F.col("longitude") + 43.3) / 8).cache()
    trips, days, here = defaultdict(list), defaultdict(set), defaultdict(set)
    for p in silver.collect():
        line = (p.line or "").strip(" ").upper()
        if p.capture_timestamp and line not in ("", "0"):
            trips[p.vehicle_id, p.capture_date, line].append(cell_of(p))
            days[line].add(p.capture_date)
            here[line, cell_of(p)].add(p.capture_date)
    on = defaultdict(set)
    for (line, cell), seen in here.items():
        if 4 * len(seen) >= len(days[line]):
            on[cell].add(line)
    want = {}
    for (vehicle, day, line), cells in trips.items():
        served = Counter(other for c in cells for other in on[c])
        if served[line] < len(cells):
            served = {k: n for k, n in served.items() if n}
            likely = min(served, key=lambda k: (-served[k], k != line, k), default=None)
            want[vehicle, day, line] = (len(cells), len(cells) - served.get(line, 0), likely)
    got = {(r.vehicle_id, r.capture_date, r.line): (r.pings, r.off_route_pings, r.likely_line)
           for r in routes.off_route_vehicles(silver).collect()}
    assert got == want and {likely == line for (_, _, line), (_, _, likely) in want.items()} == {True, False}


def test_zone_travel_times_equal_a_plain_loop(spark, sf_tiny):
    pings = service.tracked_pings(bronze(spark, sf_tiny)).cache()
    by_vehicle = defaultdict(list)
    for p in pings.collect():
        by_vehicle[p.vehicle_id].append(p)
    times = defaultdict(list)
    for trip in service.vehicle_trips(pings).collect():
        reached = {}
        for p in sorted(by_vehicle[trip.vehicle_id], key=lambda p: p.capture_timestamp):
            if trip.started_at <= p.capture_timestamp <= trip.ended_at:
                reached.setdefault(cell_of(p), p.capture_timestamp)
        zones = list(reached.items())
        for i, (a, start) in enumerate(zones):
            for b, end in zones[i + 1:]:
                times[*a, *b, period(start.hour)].append((end - start) // timedelta(seconds=1))
    got = {tuple(r[:5]): tuple(r[5:]) for r in routes.zone_travel_times(pings).collect()}
    assert got == {k: (len(v), at_least(v, 0.5), at_least(v, 0.9)) for k, v in times.items()} and got


def buses(spark, pairs):
    """The register of ids and plates made up for the test."""
    start = datetime(2025, 10, 27, tzinfo=timezone.utc)
    rows = [(start + timedelta(minutes=i), vehicle, None, None, None, None, None, plate, None, None, None, "f")
            for i, (vehicle, plate) in enumerate(pairs)]
    return {r.vehicle_id: r for r in register.fleet_register(spark.createDataFrame(rows, BRONZE_TABLE_DDL)).collect()}


def test_a_chain_of_plates_is_one_bus(spark):
    n = 300
    mixed = [f"{i * 7919 % 10007:05d}" for i in range(n)]
    chain = [(mixed[i], f"p{j}") for i in range(n) for j in (i, i + 1)]
    found = buses(spark, chain + [(" x1 ", "Q"), ("X1", None), ("y", " q "), ("z", ""), ("z", " "), ("", "Q"), (None, "p0")])
    assert {(found[i].bus_id, found[i].ids, found[i].plates) for i in mixed} == {(min(mixed), n, n + 1)}
    assert {k: tuple(found[k][1:4]) for k in ("X1", "Y", "Z")} == {"X1": ("X1", 2, 1), "Y": ("X1", 2, 1), "Z": ("Z", 1, 0)}
    assert found["Y"].last_seen - found["Y"].first_seen == timedelta(minutes=2) and len(found) == n + 3


def test_register_equals_merged_sets(spark, sf_tiny):
    rows = bronze(spark, sf_tiny).select("vehicle_id", "placa").distinct().collect()
    bus = {}
    for r in rows:
        vehicle, plate = ((c or "").strip(" ").upper() for c in r)
        if vehicle:
            together = set().union(*(bus.get(k, {k}) for k in [("id", vehicle), *([("plate", plate)] if plate else [])]))
            for k in together:
                bus[k] = together
    want = {k[1]: (min(i for kind, i in b if kind == "id"), sum(kind == "id" for kind, _ in b), sum(kind == "plate" for kind, _ in b))
            for k, b in bus.items() if k[0] == "id"}
    assert {r.vehicle_id: tuple(r[1:4]) for r in register.fleet_register(bronze(spark, sf_tiny)).collect()} == want


def test_restatements_compare_two_full_reports(spark, sf_small):
    pings, files = bronze(spark, sf_small), read_table(spark, sf_small, "bronze_files")
    stored = {r.file_path: r.modified_at for r in files.collect()}
    names = spark.createDataFrame(list(stored.items()), "source_file string, stored_at timestamp")
    in_time = pings.join(names, "source_file", "left").where(
        "stored_at IS NULL OR stored_at <= CAST(date_add(CAST(capture_timestamp AS DATE), 1) AS TIMESTAMP) + INTERVAL 2 HOURS")

    def report(rows):
        kept = clean_chain_a(rows).where("capture_timestamp IS NOT NULL").groupBy("capture_date", "line", "period_of_day").agg(
            F.count_distinct("vehicle_id"), F.count("*"), F.avg("speed_kmh"))
        return {tuple(r[:3]): tuple(r[3:]) for r in kept.collect()}

    first, current = report(in_time), report(pings)
    want = {}
    for key in first.keys() | current.keys():
        a, b = first.get(key, (0, 0, None)), current.get(key, (0, 0, None))
        if a[:2] != b[:2] or (a[2] is None) != (b[2] is None) or (a[2] is not None and abs(a[2] - b[2]) > 0.1):
            want[key] = (a[0], b[0], a[1], b[1], pytest.approx(a[2], abs=0.006), pytest.approx(b[2], abs=0.006))
    got = {tuple(r[:3]): tuple(r[3:]) for r in figures.gold_restatements(pings, files).collect()}
    assert got == want and want


def test_unusual_figures_lie_outside_the_quartiles(spark, sf_small):
    gold = gold_a(spark, sf_small).cache()
    values = defaultdict(dict)
    for r in gold.where("date_partition IS NOT NULL").collect():
        for measure in figures.JUDGED_MEASURES:
            if r[measure] is not None:
                values[r.line, r.period_of_day, measure][r.date_partition] = float(r[measure])
    want = set()
    for (line, part, measure), by_day in values.items():
        q1, q3 = at_least(by_day.values(), 0.25), at_least(by_day.values(), 0.75)
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        want |= {(day, line, part, measure, v, low, high) for day, v in by_day.items() if not low <= v <= high}
    assert {tuple(r) for r in figures.unusual_line_figures(gold).collect()} == want and want


def test_fields_of_a_feed_are_followed_on_all_days(spark):
    # Responses made up for the test.
    day = datetime(2025, 10, 27, tzinfo=timezone.utc)
    bodies = [(0, '[{"a": 1, "b": "1", "A": null}, {"a": 1.5, "c": [1], "a": true}]'), (0, '{"veiculos": [{"a": {"x": 1}}]}'),
              (1, '{"b ": 2, "b": 1e3}'), (2, "[]"), (2, '[{"z": 1}, 7]'), (2, "oops")]
    rows = [(i, "f", day + timedelta(days=d), day, body) for i, (d, body) in enumerate(bodies)]
    snapshots = spark.createDataFrame(rows, "snapshot_id long, feed string, capture_timestamp timestamp, received_at timestamp, body string")
    got = {((r.capture_date - day.date()).days, r.field, r.value_type): r.records for r in feed_field_profile(snapshots).collect()}
    assert got == {
        (0, "a", "number"): 1, (0, "a", "boolean"): 1, (0, "a", "object"): 1, (0, "b", "string"): 1, (0, "b", "missing"): 2,
        (0, "A", "null"): 1, (0, "A", "missing"): 2, (0, "c", "list"): 1, (0, "c", "missing"): 2, (0, "b ", "missing"): 3,
        (1, "b ", "number"): 1, (1, "b", "number"): 1, (1, "a", "missing"): 1, (1, "A", "missing"): 1, (1, "c", "missing"): 1}


def test_field_profile_equals_parsed_responses(spark, sf_small):
    want, totals, known = Counter(), Counter(), set()
    kinds = {str: "string", bool: "boolean", type(None): "null", list: "list", dict: "object", int: "number", float: "number"}
    for r in read_table(spark, sf_small, "feed_snapshots").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        records = body.get("veiculos", [body]) if isinstance(body, dict) else body
        if isinstance(records, list) and all(isinstance(v, dict) for v in records):
            for record in records:
                totals[r.feed, r.capture_timestamp.date()] += 1
                for field, value in record.items():
                    known.add((r.feed, field))
                    want[r.feed, r.capture_timestamp.date(), field, kinds[type(value)]] += 1
    held = Counter()
    for (feed, day, field, _), n in want.items():
        held[feed, day, field] += n
    for (feed, day), n in totals.items():
        for of_feed, field in known:
            if of_feed == feed and held[feed, day, field] < n:
                want[feed, day, field, "missing"] = n - held[feed, day, field]
    got = feed_field_profile(read_table(spark, sf_small, "feed_snapshots")).collect()
    assert {(r.feed, r.capture_date, r.field, r.value_type): r.records for r in got} == dict(want)
