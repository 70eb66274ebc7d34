"""The whole loop as one stream: feed responses become batches, landed files,
bronze and both gold tables.

Captures are numbered per feed in the order in which their first response with
pings arrived, and every ``n`` of them form a batch. Each micro-batch lands the
batches that it completes, along with further pings of captures landed before,
and refreshes gold from the landed files. All is stored by epoch, so a
micro-batch that runs again after a failure rewrites its own files.

State: the pings of open batches and each feed's number of captures. Which
responses and captures are known is stored by capture day, and only the days of
the micro-batch are read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.operators.clean import enrich_chain_b
from fleetlake.operators.metrics import line_summary
from fleetlake.plans.ingest import first_deliveries
from fleetlake.plans.sinks import CSV_OPTIONS
from fleetlake.schemas import BRONZE_A_COLUMNS, BRONZE_A_DDL, BRONZE_TABLE_DDL, GOLD_B_COLUMNS
from fleetlake.session import read_if_stored
from fleetlake.sources.snapshots import flatten_snapshots, with_shape
from fleetlake.streaming.common import persisted, previous_state, write_state
from fleetlake.streaming.gold import refresh_gold, stored_line_summary

RESPONSE = ["feed", "capture_timestamp", "digest"]
CAPTURE = ["feed", "capture_timestamp"]
KNOWN_DDL = "feed string, capture_timestamp timestamp, digest string, position bigint, capture_date date, epoch bigint"


def _number_responses(new: DataFrame, known: DataFrame, totals: DataFrame | None) -> DataFrame:
    """(feed, capture_timestamp, digest, position) of new responses with pings."""
    usable = with_shape(new).where("pings > 0").select(*RESPONSE, "received_at", "snapshot_id")
    placed = known.select(*CAPTURE, "position").distinct()
    fresh = usable.join(placed, CAPTURE, "left_anti").groupBy(*CAPTURE).agg(
        F.min(F.struct("received_at", "snapshot_id")).alias("first"))
    fresh = fresh.withColumn("position", F.row_number().over(Window.partitionBy("feed").orderBy("first")) - 1)
    if totals is not None:
        fresh = fresh.join(totals, "feed", "left").withColumn("position", F.col("position") + F.coalesce("total", F.lit(0)))
    return usable.join(placed.union(fresh.select(*CAPTURE, F.col("position").cast("long"))), CAPTURE).select(*RESPONSE, "position")


def land_complete_batches(responses: DataFrame, epoch_id: int, root: str, n: int = 10) -> DataFrame:
    """Land what the micro-batch completes, one CSV file per feed and batch, and
    return the landed pings as read back."""
    spark, store, landing = responses.sparkSession, f"{root}/responses", f"{root}/landing/epoch={epoch_id}"
    days = [r[0] for r in responses.select(F.to_date("capture_timestamp")).distinct().collect()]
    known = read_if_stored(spark.read.schema(KNOWN_DDL), store)
    if known is None:
        known = spark.createDataFrame([], KNOWN_DDL)
    known = known.where(F.col("capture_date").isin(days) & (F.col("epoch") < epoch_id))
    new = first_deliveries(responses).withColumn("digest", F.sha2("body", 256)).join(known, RESPONSE, "left_anti")
    totals, totals_slot = previous_state(spark, f"{root}/state_totals", epoch_id)
    (_number_responses(new, known, totals)
     .withColumn("capture_date", F.to_date("capture_timestamp")).withColumn("epoch", F.lit(epoch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("capture_date", "epoch").parquet(store))
    numbered = spark.read.schema(KNOWN_DDL).parquet(store).where(F.col("capture_date").isin(days) & (F.col("epoch") == epoch_id))

    counted = numbered.groupBy("feed").agg((F.max("position") + 1).alias("total"))
    if totals is not None:
        counted = counted.unionByName(totals).groupBy("feed").agg(F.max("total").alias("total"))
    totals = write_state(counted, f"{root}/state_totals", epoch_id, totals_slot)

    held = flatten_snapshots(new, keep=RESPONSE).join(numbered.select(*RESPONSE, "position"), RESPONSE).select(
        "feed", "position", *BRONZE_A_COLUMNS)
    opened, open_slot = previous_state(spark, f"{root}/state_open", epoch_id)
    if opened is not None:
        held = held.unionByName(opened)
    held = held.join(totals, "feed").withColumn("ready", F.col("position") < F.col("total") - F.col("total") % n).drop("total")
    write_state(held.where("NOT ready").drop("ready"), f"{root}/state_open", epoch_id, open_slot, one_file=False)
    (held.where("ready").select("feed", F.floor(F.col("position") / n).alias("batch_index"), *BRONZE_A_COLUMNS)
     .repartition("feed", "batch_index").write.mode("overwrite").partitionBy("feed", "batch_index").options(**CSV_OPTIONS).csv(landing))
    return (spark.read.schema(BRONZE_A_DDL).options(**CSV_OPTIONS, multiLine="true", recursiveFileLookup="true").csv(landing)
            .withColumn("source_file", F.col("_metadata.file_path")))


def start_fleet_refresh(responses: DataFrame, root: str, checkpoint: str, n: int = 10, as_of: datetime | None = None,
                        available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    def process(batch: DataFrame, epoch_id: int) -> None:
        landed = land_complete_batches(batch, epoch_id, root, n)
        persisted(lambda pings, epoch: refresh_gold(pings, epoch, root, as_of))(landed, epoch_id)

    w = responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(persisted(process))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def landed_line_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold B over all landed batches; empty before the first."""
    if read_if_stored(spark.read, f"{root}/gold_line_summary") is None:
        return line_summary(enrich_chain_b(spark.createDataFrame([], BRONZE_TABLE_DDL))).select(*GOLD_B_COLUMNS)
    return stored_line_summary(spark, root)
