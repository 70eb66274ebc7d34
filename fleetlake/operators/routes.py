"""Where lines run: vehicles away from their line's route, and travel times
between the zones of the city. Zones are the cells of the position heat map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.telemetry import period_of_day
from fleetlake.operators.reports import grid_cell
from fleetlake.operators.service import line_code, vehicle_trips

ZONE = ["cell_lat", "cell_lon"]


def _zone(cell: float) -> list[Column]:
    return [grid_cell("latitude", cell).alias("cell_lat"), grid_cell("longitude", cell).alias("cell_lon")]


def off_route_vehicles(silver: DataFrame, cell: float = 0.01, share: float = 0.25) -> DataFrame:
    """Vehicles with pings off the route of the line that they report, by day,
    and the line whose route holds most of those days' pings.

    A cell belongs to a line's route if the line was seen there on at least
    ``share`` of the days on which it was seen at all. Of several equally likely
    lines the reported one counts, then the smallest. Pings are counted per
    vehicle, day, line and cell before anything is joined, so neither a busy
    line nor a busy cell makes a large group.
    """
    group = ["vehicle_id", "capture_date", "line"]
    seen = (silver.where("capture_timestamp IS NOT NULL").withColumn("line", line_code()).where("line IS NOT NULL")
            .groupBy(*group, *_zone(cell)).agg(F.count("*").alias("n")))
    days = seen.groupBy("line").agg(F.count_distinct("capture_date").alias("days"))
    routes = (seen.groupBy("line", *ZONE).agg(F.count_distinct("capture_date").alias("days_here"))
              .join(days, "line").where(F.col("days_here") >= share * F.col("days"))
              .groupBy(*ZONE).agg(F.collect_list("line").alias("lines")))
    # Besides every line through its cell, a ping counts once for no line: the total.
    served = F.array_append(F.coalesce("lines", F.array().cast("array<string>")), F.lit(None).cast("string"))
    counts = (seen.join(routes, ZONE, "left").select(*group, "n", F.explode(served).alias("served"))
              .groupBy(*group, "served").agg(F.sum("n").alias("n")))
    other = F.col("served") != F.col("line")
    likeliest = F.min(F.when(F.col("served").isNotNull(), F.struct((-F.col("n")).alias("order"), other.alias("other"), "served")))
    return counts.groupBy(*group).agg(
        F.max(F.when(F.col("served").isNull(), F.col("n"))).alias("pings"),
        F.coalesce(F.max(F.when(~other, F.col("n"))), F.lit(0)).alias("on_route"),
        likeliest["served"].alias("likely_line"),
    ).where("on_route < pings").select(*group, "pings", (F.col("pings") - F.col("on_route")).alias("off_route_pings"), "likely_line")


def zone_travel_times(pings: DataFrame, cell: float = 0.01) -> DataFrame:
    """Median and 90th percentile of the time from one zone to a later one of
    the same trip, by the period of day in which the earlier one is reached.

    ``pings`` are ``tracked_pings``. A trip meets its pings day by day, so a
    vehicle's whole history is never compared with itself. The zones of a trip
    are no more than the cells it crosses. Percentiles keep one counter for each
    different whole second, however many trips there are.
    """
    day = F.to_date("capture_timestamp")
    trips = vehicle_trips(pings).select("vehicle_id", "started_at", "ended_at", F.explode(
        F.sequence(F.to_date("started_at"), F.to_date("ended_at"))).alias("day"))
    reached = (pings.select("vehicle_id", day.alias("day"), "capture_timestamp", *_zone(cell)).join(trips, ["vehicle_id", "day"])
               .where(F.col("capture_timestamp").between(F.col("started_at"), F.col("ended_at")))
               .groupBy("vehicle_id", "started_at", *ZONE).agg(F.min("capture_timestamp").alias("at")))
    ways = reached.groupBy("vehicle_id", "started_at").agg(F.sort_array(F.collect_list(F.struct("at", *ZONE))).alias("zones"))
    pairs = (ways.select("zones", F.posexplode("zones").alias("place", "start"))
             .select("start", F.explode(F.slice("zones", F.col("place") + 2, F.size("zones"))).alias("end")))
    micros = F.unix_micros("end.at") - F.unix_micros("start.at")
    return pairs.select(
        F.col("start.cell_lat").alias("from_lat"), F.col("start.cell_lon").alias("from_lon"),
        F.col("end.cell_lat").alias("to_lat"), F.col("end.cell_lon").alias("to_lon"),
        period_of_day(F.col("start.at")).alias("period_of_day"), F.floor(micros / 1_000_000).alias("seconds"),
    ).groupBy("from_lat", "from_lon", "to_lat", "to_lon", "period_of_day").agg(
        F.count("*").alias("trips"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("long").alias("median_seconds"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY seconds)").cast("long").alias("p90_seconds"))
