"""How lines are run: vehicle trips, bunched buses and gaps in a line's service.

All start from ``tracked_pings``: clean pings that tell line and direction.
"""

from __future__ import annotations

from math import ceil, cos, degrees, radians, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.telemetry import CITY_BOX, Box, count_where
from fleetlake.operators.batching import sequence_positions
from fleetlake.operators.clean import chain_a_valid, keep_newest_fix

EARTH_KM = 6371.0


def line_code(line: str = "line") -> Column:
    """A line in capitals without outer spaces; NULL where none is assigned."""
    code = F.upper(F.trim(line))
    return F.when(~code.isin("", "0"), code)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def tracked_pings(bronze: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """One ping per vehicle and capture, of those with a line and a direction."""
    pings = bronze.where(chain_a_valid(box) & F.col("capture_timestamp").isNotNull()).select(
        "vehicle_id", "capture_timestamp", line_code().alias("line"), F.lower(F.trim("sentido")).alias("direction"),
        "latitude", "longitude", "timestamp_gps", "raw_data")
    pings = pings.where(F.col("line").isNotNull() & F.col("direction").isin("ida", "volta"))
    return keep_newest_fix(pings).drop("timestamp_gps", "raw_data")


def _new_trip(before: Column, now: Column, max_gap_seconds: int) -> Column:
    pause = F.unix_micros(now.capture_timestamp) - F.unix_micros(before.capture_timestamp)
    return (before.isNull() | (before.line != now.line) | (before.direction != now.direction)
            | (pause > max_gap_seconds * 1_000_000))


def _km(a: Column, b: Column) -> Column:
    return great_circle_km(a.latitude, a.longitude, b.latitude, b.longitude)


def vehicle_trips(pings: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Trips of two or more pings: runs of one vehicle, line and direction
    without a pause over ``max_gap_seconds``.

    Trips are first formed within each day. Only a day's first and last pieces
    can go on across midnight, so only they are put in order over all days.
    """
    here = F.struct("capture_timestamp", "line", "direction", "latitude", "longitude")
    day = Window.partitionBy("vehicle_id", "day")
    ordered = day.orderBy("capture_timestamp")
    steps = (pings.select("vehicle_id", F.to_date("capture_timestamp").alias("day"), "capture_timestamp", here.alias("now"))
             .withColumn("before", F.lag("now").over(ordered))
             .withColumn("starts", _new_trip(F.col("before"), F.col("now"), max_gap_seconds))
             .withColumn("piece", F.sum(F.col("starts").cast("int")).over(ordered))
             .withColumn("km", F.when(~F.col("starts"), _km(F.col("before"), F.col("now")))))
    pieces = steps.groupBy("vehicle_id", "day", "piece").agg(
        F.min("now").alias("first"), F.max("now").alias("last"), F.count("*").alias("pings"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("km"))
    inside = (F.col("piece") > 1) & (F.col("piece") < F.max("piece").over(day))
    pieces = pieces.withColumn("alone", F.when(inside, F.col("first.capture_timestamp")))
    across = Window.partitionBy("vehicle_id", "alone").orderBy("first.capture_timestamp")
    pieces = (pieces.withColumn("before", F.lag("last").over(across)).withColumn("before_day", F.lag("day").over(across))
              .withColumn("starts", _new_trip(F.col("before"), F.col("first"), max_gap_seconds) | (F.col("before_day") == F.col("day")))
              .withColumn("started_at", F.max(F.when(F.col("starts"), F.col("first.capture_timestamp"))).over(across))
              .withColumn("km", F.col("km") + F.when(F.col("starts"), 0.0).otherwise(_km(F.col("before"), F.col("first")))))
    trips = pieces.groupBy("vehicle_id", "started_at").agg(
        F.min("first").alias("first"), F.max("last.capture_timestamp").alias("ended_at"),
        F.sum("pings").alias("pings"), F.sum("km").alias("distance_km"))
    return trips.where("pings > 1").select("vehicle_id", "first.line", "first.direction", "started_at", "ended_at",
                                           "pings", "distance_km")


def bunched_buses(pings: DataFrame, limit_km: float = 0.2, box: Box = CITY_BOX) -> DataFrame:
    """Per day, hour, line and direction: pings, and those with another vehicle
    of the line within ``limit_km`` at the same capture.

    Positions fall into cells so small that two vehicles in one cell are always
    near each other. Only vehicles alone in their cell are compared, with the
    cells around, so the work stays in proportion to the pings however many
    stand in one place. ``box`` must hold all positions.
    """
    side = 0.999 * limit_km / sqrt(2) / EARTH_KM
    narrowest = min(cos(radians(box.lat_min)), cos(radians(box.lat_max)))
    widest = 1.0 if box.lat_min <= 0 <= box.lat_max else max(cos(radians(box.lat_min)), cos(radians(box.lat_max)))
    across = ceil(sqrt(2) * widest / narrowest * 1.01)
    group = ["capture_timestamp", "line", "direction"]
    cell = [*group, "lat_cell", "lon_cell"]
    placed = (pings.withColumn("lat_cell", F.floor(F.col("latitude") / degrees(side)))
              .withColumn("lon_cell", F.floor(F.col("longitude") / degrees(side / widest)))
              .withColumn("alone", F.count("*").over(Window.partitionBy(*cell)) == 1))
    around = (placed.where("alone").select("vehicle_id", *group, F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                                           "lat_cell", "lon_cell")
              .withColumn("lat_cell", F.explode(F.sequence(F.col("lat_cell") - 2, F.col("lat_cell") + 2)))
              .withColumn("lon_cell", F.explode(F.sequence(F.col("lon_cell") - across, F.col("lon_cell") + across))))
    others = placed.select(*cell, "latitude", "longitude", F.col("vehicle_id").alias("other"))
    near = (around.join(others, cell).where(F.col("vehicle_id") != F.col("other"))
            .where(great_circle_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")) <= limit_km)
            .select("vehicle_id", "capture_timestamp").distinct().withColumn("near", F.lit(True)))
    time = F.col("capture_timestamp")
    return placed.join(near, ["vehicle_id", "capture_timestamp"], "left").groupBy(
        F.to_date(time).alias("capture_date"), F.hour(time).cast("long").alias("capture_hour"), "line", "direction").agg(
        F.count("*").alias("pings"), count_where(~F.col("alone") | F.col("near")).alias("bunched_pings"))


def line_service_gaps(bronze: DataFrame, missed: int = 5, box: Box = CITY_BOX) -> DataFrame:
    """Stretches of at least ``missed`` captures in which a line was not seen,
    between two captures that show it. Time without any capture makes no gap."""
    seen = bronze.where(chain_a_valid(box) & F.col("capture_timestamp").isNotNull()).select(
        "capture_timestamp", line_code().alias("line")).distinct()
    captures = sequence_positions(seen.select("capture_timestamp").distinct().withColumn("feed", F.lit("all")),
                                  "feed", "capture_timestamp").select("capture_timestamp", "seq")
    shown = sequence_positions(seen.where("line IS NOT NULL"), "line", "capture_timestamp").where(
        "prev_ts IS NOT NULL").select("line", F.col("prev_ts").alias("gap_start"), F.col("capture_timestamp").alias("gap_end"))
    start = captures.select(F.col("capture_timestamp").alias("gap_start"), F.col("seq").alias("start_seq"))
    end = captures.select(F.col("capture_timestamp").alias("gap_end"), F.col("seq").alias("end_seq"))
    return shown.join(start, "gap_start").join(end, "gap_end").select(
        "line", "gap_start", "gap_end", (F.col("end_seq") - F.col("start_seq") - 1).alias("missed_captures")).where(
        F.col("missed_captures") >= missed)
