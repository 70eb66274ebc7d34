"""Ten-minute capture windows on the bronze ping stream.

Vehicles are numbered as they first appear, so the distinct vehicles of a
window are a bitmap, and two bitmaps of one window merge into the exact count.
Windows rest in storage by day. A micro-batch reads and rewrites only the days
that its pings fall on, so a late row still updates its old window, and what
the stream keeps beside the windows is one number per vehicle.

Each day has two slots: a micro-batch reads the newest earlier one and writes
the other, so it can run again after a failure and stores never pile up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.session import read_if_stored
from fleetlake.streaming.common import persisted, write_epoch

NUMBERS_DDL = "vehicle_id string, number bigint, epoch bigint"
WINDOWS_DDL = ("window_start timestamp, window_end timestamp, bucket bigint, pings bigint, captures array<timestamp>, vehicles binary, "
               "epoch bigint, window_day date, slot int")
KEY = ["window_start", "window_end", "bucket"]


def number_vehicles(pings: DataFrame, path: str, epoch_id: int) -> DataFrame:
    """(vehicle_id, number) of all vehicles so far, those new in this epoch
    numbered after the earlier ones and stored with it."""
    spark = pings.sparkSession
    stored = read_if_stored(spark.read.schema(NUMBERS_DDL), path)
    known = spark.createDataFrame([], NUMBERS_DDL) if stored is None else stored.where(F.col("epoch") < epoch_id)
    new = pings.select("vehicle_id").dropna().distinct().join(known, "vehicle_id", "left_anti")
    if new.isEmpty():
        return known.select("vehicle_id", "number")
    first = known.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
    # One ordered pass over the vehicles never seen before, at most the fleet.
    number = (F.row_number().over(Window.orderBy("vehicle_id")) - 1 + first).cast("long")
    write_epoch(new.select("vehicle_id", number.alias("number")), path, epoch_id)
    return spark.read.schema(NUMBERS_DDL).parquet(path).where(F.col("epoch") <= epoch_id).select("vehicle_id", "number")


def window_bitmaps(pings: DataFrame, numbers: DataFrame, width_minutes: int = 10) -> DataFrame:
    """Pings, capture times and a bitmap of vehicles per window and bucket of
    32,768 vehicle numbers. Pings without a vehicle count in the first bucket."""
    window = F.window("capture_timestamp", f"{width_minutes} minutes")
    placed = pings.where("capture_timestamp IS NOT NULL").select("capture_timestamp", "vehicle_id").join(numbers, "vehicle_id", "left")
    return (placed.groupBy(window.alias("w"), F.coalesce(F.bitmap_bucket_number("number"), F.lit(1)).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("pings"), F.collect_set("capture_timestamp").alias("captures"),
                 F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("vehicles"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "bucket", "pings", "captures", "vehicles"))


def _all_captures() -> Column:
    return F.array_distinct(F.flatten(F.collect_list("captures")))


def merge_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*KEY).agg(F.sum("pings").alias("pings"), _all_captures().alias("captures"),
                                   F.bitmap_or_agg("vehicles").alias("vehicles"))


def _newest(stored: DataFrame) -> DataFrame:
    """Of each day, the slot written last."""
    newest = stored.groupBy("window_day").agg(F.max("epoch").alias("epoch"))
    return stored.join(newest, ["window_day", "epoch"])


def start_ten_minute_windows(pings: DataFrame, root: str, checkpoint: str, width_minutes: int = 10,
                             available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    def process(batch: DataFrame, epoch_id: int) -> None:
        spark, store = batch.sparkSession, f"{root}/days"
        new = window_bitmaps(batch, number_vehicles(batch, f"{root}/vehicles", epoch_id), width_minutes)
        days = [r[0] for r in new.select(F.to_date("window_start")).distinct().collect()]
        stored = read_if_stored(spark.read.schema(WINDOWS_DDL), store)
        earlier = spark.createDataFrame([], WINDOWS_DDL) if stored is None else _newest(
            stored.where(F.col("window_day").isin(days) & (F.col("epoch") < epoch_id)))
        slots = {r.window_day: 1 - r.slot for r in earlier.select("window_day", "slot").distinct().collect()}
        slot = F.lit(0)
        for day, free in slots.items():
            slot = F.when(F.col("window_day") == F.lit(day), free).otherwise(slot)
        merged = merge_windows(new.unionByName(earlier.select(new.columns))).withColumn("epoch", F.lit(epoch_id).cast("long"))
        (merged.withColumn("window_day", F.to_date("window_start")).withColumn("slot", slot).repartition("window_day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window_day", "slot").parquet(store))

    w = pings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(persisted(process))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def current_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every window with its captures, pings and distinct vehicles so far."""
    stored = read_if_stored(spark.read.schema(WINDOWS_DDL), f"{root}/days")
    windows = spark.createDataFrame([], WINDOWS_DDL) if stored is None else _newest(stored)
    return (windows.groupBy("window_start", "window_end")
            .agg(F.size(_all_captures()).cast("long").alias("captures"), F.sum("pings").alias("pings"),
                 F.sum(F.bitmap_count("vehicles")).alias("vehicles")))
