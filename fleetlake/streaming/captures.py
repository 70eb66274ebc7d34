"""Outage alerts on the live snapshot stream.

Usable captures are stored once, when first seen, under
``captures/capture_date=<day>/epoch=<id>``; a repeated delivery is recognised
by looking up only the days of the epoch's captures. Two small states sit
beside them in alternating slots (see ``streaming.common.previous_state``):
each feed's first and last capture, and the current gap set. Every write is
either an epoch's own partition or the slot the epoch owns, so a replayed
epoch rewrites exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.telemetry import whole_seconds_between
from fleetlake.operators.batching import sequence_positions
from fleetlake.session import read_if_stored
from fleetlake.sources.snapshots import with_shape
from fleetlake.streaming.common import persisted, previous_state, write_epoch, write_state

CAPTURES_DDL = ("feed string, capture_timestamp timestamp, arrival timestamp, seq bigint, "
                "capture_date date, epoch bigint")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    stored = read_if_stored(spark.read.schema(ddl), path)
    return spark.createDataFrame([], ddl) if stored is None else stored


def read_days(spark: SparkSession, path: str, ddl: str, days: list) -> DataFrame:
    """Rows stored under the given ``capture_date`` partitions only."""
    if not days:
        return spark.createDataFrame([], ddl)
    names = ",".join(NULL_PARTITION if d is None else d.isoformat() for d in days)
    stored = read_if_stored(spark.read.schema(ddl).option("basePath", path), f"{path}/capture_date={{{names}}}")
    return spark.createDataFrame([], ddl) if stored is None else stored


def write_days(df: DataFrame, path: str, epoch_id: int) -> None:
    """One epoch's captures or pings, one file per day: an epoch holds a few
    minutes of captures, so one writer per day avoids a file per task."""
    (df.repartition("capture_date").withColumn("epoch", F.lit(epoch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("capture_date", "epoch").parquet(path))


def stored_captures(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, f"{root}/captures", CAPTURES_DDL)


POSITIONS_DDL = "feed string, last_seq bigint, first_ts timestamp, last_ts timestamp"


def register_captures(snapshots: DataFrame, root: str,
                      epoch_id: int) -> tuple[DataFrame, DataFrame, DataFrame, list]:
    """Store this epoch's first-seen usable captures, numbered after the feed's
    earlier captures in arrival order. Returns the new captures, the per-feed
    state before and after them (last position, first and last capture time),
    and the days the new captures fall on."""
    spark = snapshots.sparkSession
    usable = (with_shape(snapshots).where(F.col("pings") > 0)
              .groupBy("feed", "capture_timestamp").agg(F.min("received_at").alias("arrival"))
              .withColumn("capture_date", F.to_date("capture_timestamp")))
    days = [r[0] for r in usable.select("capture_date").distinct().collect()]  # a handful of days
    prior = read_days(spark, f"{root}/captures", CAPTURES_DDL, days).where(F.col("epoch") < epoch_id)
    fresh = usable.join(prior.select("feed", "capture_timestamp"), ["feed", "capture_timestamp"], "left_anti")
    counters, slot = previous_state(spark, f"{root}/feed_positions", epoch_id)
    if counters is None:
        counters = spark.createDataFrame([], POSITIONS_DDL)
    order = Window.partitionBy("feed").orderBy("arrival", "capture_timestamp")
    fresh = (fresh.join(counters, "feed", "left")
             .withColumn("seq", (F.coalesce("last_seq", F.lit(0)) + F.row_number().over(order)).cast("long"))
             .select("feed", "capture_timestamp", "arrival", "seq", "capture_date"))
    write_days(fresh, f"{root}/captures", epoch_id)
    fresh = read_days(spark, f"{root}/captures", CAPTURES_DDL, days).where(F.col("epoch") == epoch_id)
    added = fresh.groupBy("feed").agg(F.max("seq").alias("last_seq"), F.min("capture_timestamp").alias("first_ts"),
                                      F.max("capture_timestamp").alias("last_ts"))
    merged = (counters.unionByName(added).groupBy("feed")
              .agg(F.max("last_seq").alias("last_seq"), F.min("first_ts").alias("first_ts"),
                   F.max("last_ts").alias("last_ts")))
    return fresh, counters, write_state(merged, f"{root}/feed_positions", epoch_id, slot), days


GAPS_DDL = "feed string, gap_start timestamp, gap_end timestamp, gap_seconds bigint, epoch bigint"
GAP_KEY = ["feed", "gap_start", "gap_end"]


def gap_update(points: DataFrame, positions: DataFrame, gaps: DataFrame,
               threshold_seconds: int = 300) -> tuple[DataFrame, DataFrame]:
    """Gaps added and removed when new captures join a feed's history.

    ``points`` are the new captures (feed, capture_timestamp), ``positions``
    each feed's first and last earlier capture, ``gaps`` its current gaps. A
    new capture can only change the one interval it falls in: a current gap,
    or the open stretch before the first or after the last capture (a capture
    between two close ones changes nothing). Each point finds that interval
    with an as-of pass over the feed's intervals, whose number is the feed's
    outages, not its captures. Consecutive pairs among the points and their
    interval's ends, in one ordered pass split by day, give the added gaps;
    the real gaps that received points are removed.
    """
    thr = threshold_seconds * 1_000_000
    real = gaps.select("feed", F.col("gap_start").alias("lo"), F.col("gap_end").alias("hi"), F.lit(True).alias("real"))
    head = positions.select("feed", F.lit(None).cast("timestamp").alias("lo"), F.col("first_ts").alias("hi"),
                            F.lit(False).alias("real"))
    tail = positions.select("feed", F.col("last_ts").alias("lo"), F.lit(None).cast("timestamp").alias("hi"),
                            F.lit(False).alias("real"))
    unseen = (points.select("feed").distinct().join(positions.select("feed"), "feed", "left_anti")
              .select("feed", F.lit(None).cast("timestamp").alias("lo"), F.lit(None).cast("timestamp").alias("hi"),
                      F.lit(False).alias("real")))
    intervals = real.unionByName(head).unionByName(tail).unionByName(unseen)
    floor_ts = F.lit("0001-01-01 00:00:00").cast("timestamp")
    events = (intervals.select("feed", F.coalesce("lo", floor_ts).alias("t"), F.lit(0).alias("_kind"),
                               F.struct("lo", "hi", "real").alias("iv"))
              .unionByName(points.select("feed", F.col("capture_timestamp").alias("t"), F.lit(1).alias("_kind"),
                                         F.lit(None).cast("struct<lo:timestamp,hi:timestamp,real:boolean>")
                                         .alias("iv"))))
    w = Window.partitionBy("feed").orderBy("t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    placed = (events.withColumn("_iv", F.last("iv", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
              .select("feed", "t", F.col("_iv.lo").alias("lo"), F.col("_iv.hi").alias("hi"),
                      F.col("_iv.real").alias("real")))
    inside = placed.where((F.col("lo").isNull() | (F.col("lo") < F.col("t")))
                          & (F.col("hi").isNull() | (F.col("t") < F.col("hi"))))
    touched = inside.select("feed", "lo", "hi", "real").distinct()
    interval_key = F.concat_ws("|", "feed", F.coalesce(F.col("lo").cast("string"), F.lit("-")))
    ends = (touched.where(F.col("lo").isNotNull()).select("feed", "lo", F.col("lo").alias("t"))
            .unionByName(touched.where(F.col("hi").isNotNull()).select("feed", "lo", F.col("hi").alias("t"))))
    seq_rows = (inside.select("feed", "lo", "t").unionByName(ends)
                .select("feed", F.col("t").alias("capture_timestamp"), interval_key.alias("_k")))
    seq = sequence_positions(seq_rows, "_k", "capture_timestamp")
    span = F.unix_micros("capture_timestamp") - F.unix_micros("prev_ts")
    added = (seq.where(F.col("prev_ts").isNotNull() & (span > thr))
             .select("feed", F.col("prev_ts").alias("gap_start"), F.col("capture_timestamp").alias("gap_end"),
                     whole_seconds_between("prev_ts", "capture_timestamp").alias("gap_seconds")))
    removed = touched.where("real").select("feed", F.col("lo").alias("gap_start"), F.col("hi").alias("gap_end"))
    return added, removed


CURRENT_GAPS_DDL = "feed string, gap_start timestamp, gap_end timestamp, gap_seconds bigint"


def start_feed_gaps(snapshots: DataFrame, root: str, checkpoint: str, threshold_seconds: int = 300,
                    available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Outage alerts on the snapshot stream.

    Per epoch, the new captures are placed into the current gap set (a
    two-slot state) with ``gap_update``; added gaps are logged as alerts
    (each raised once), removed ones (split or closed by an out-of-order
    capture) are logged too, and the new gap set becomes the state. Nothing
    reads the stored capture history, and a replayed epoch computes the same
    changes from the same earlier state.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fresh, before, _after, _days = register_captures(batch, root, epoch_id)
        gaps, slot = previous_state(spark, f"{root}/gaps", epoch_id)
        if gaps is None:
            gaps = spark.createDataFrame([], CURRENT_GAPS_DDL)
        added, removed = gap_update(fresh.select("feed", "capture_timestamp"), before, gaps, threshold_seconds)
        write_epoch(added, f"{root}/gaps_added", epoch_id)
        write_epoch(removed, f"{root}/gaps_removed", epoch_id)
        current = gaps.join(removed, GAP_KEY, "left_anti").unionByName(added)
        write_state(current, f"{root}/gaps", epoch_id, slot)

    w = snapshots.writeStream.option("checkpointLocation", checkpoint).foreachBatch(persisted(process))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def gap_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every gap alert raised, with the epoch that raised it."""
    return _read(spark, f"{root}/gaps_added", GAPS_DDL)


def current_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The current gap set: the newest gap state."""
    gaps, _slot = previous_state(spark, f"{root}/gaps", 2 ** 62)
    return gaps if gaps is not None else spark.createDataFrame([], CURRENT_GAPS_DDL)
