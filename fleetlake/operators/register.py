"""The fleet register: which vehicle ids belong to one bus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import materialize


def _code(c: str) -> Column:
    text = F.upper(F.trim(c))
    return F.when(text != "", text)


def smallest_connected(links: DataFrame) -> DataFrame:
    """(node, root) from links (a, b): the smallest node each one hangs together
    with. Roots themselves are left out.

    Every round first links each node's larger neighbours to its smallest one,
    then does so for its smaller neighbours, until only stars remain (Kiveris et
    al., 2014). Chains of any length take a number of rounds that grows with
    the logarithm of their length, and links never become more.
    """
    def linked_to_least(pairs: DataFrame, least: Column) -> DataFrame:
        roots = pairs.groupBy("node").agg(least.alias("root"))
        return pairs.join(roots, "node")

    def state(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    stars = materialize(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "stars")
    before, now = None, state(stars)
    while now != before:
        both = stars.select("node", F.col("root").alias("near")).union(stars.select("root", "node"))
        large = linked_to_least(both, F.least("node", F.min("near"))).where("near > node").select(
            F.col("near").alias("node"), F.col("root").alias("near")).distinct()
        small = linked_to_least(large, F.min("near"))
        stars = materialize(small.select("node", "root").union(small.where("near != root").select("near", "root")).distinct(), "stars")
        before, now = now, state(stars)
    return stars


def fleet_register(bronze: DataFrame) -> DataFrame:
    """Each vehicle id with its bus: all ids that share a plate, directly or by
    way of other ids and plates. ``bus_id`` is the smallest of them. Case and outer
    spaces of ids and plates don't count; an id without a plate is a bus of its own.

    Pings are first reduced to one row per id and plate.
    """
    seen = materialize(bronze.select(_code("vehicle_id").alias("vehicle_id"), _code("placa").alias("plate"), "capture_timestamp")
                       .where("vehicle_id IS NOT NULL").groupBy("vehicle_id", "plate").agg(
        F.min("capture_timestamp").alias("first_seen"), F.max("capture_timestamp").alias("last_seen")), "ids_and_plates")
    plated = seen.where("plate IS NOT NULL")
    links = plated.join(plated.groupBy("plate").agg(F.min("vehicle_id").alias("b")), "plate").select(F.col("vehicle_id").alias("a"), "b")
    roots = smallest_connected(links).select(F.col("node").alias("vehicle_id"), "root")
    placed = seen.join(roots, "vehicle_id", "left").withColumn("bus_id", F.coalesce("root", "vehicle_id"))
    buses = placed.groupBy("bus_id").agg(
        F.count_distinct("vehicle_id").alias("ids"), F.count_distinct("plate").alias("plates"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return placed.select("vehicle_id", "bus_id").distinct().join(buses, "bus_id").select(
        "vehicle_id", "bus_id", "ids", "plates", "first_seen", "last_seen")
