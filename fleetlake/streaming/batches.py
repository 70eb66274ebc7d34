"""Count-window batching of captures on the live snapshot stream.

Spark's keyed state holds, for every feed, how many captures it has had, which
responses are known and which captures make up each batch. A response passes
the state once: if its capture is new, it takes the next place in the open
batch; a repeated delivery is dropped; other content of a known capture joins
that capture's batch, whose file is then written anew. The state store keeps a
version per micro-batch, so a stop, a replay or a lost executor changes nothing.
One task holds a feed's state, so only keys pass it: response texts go beside it
and are parsed by as many tasks as they need.

Pings are stored by capture day and epoch, and a batch that closes reads only
the days of its own captures.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from fleetlake.functions.telemetry import whole_seconds_between
from fleetlake.plans.sinks import batch_file_name, write_batches_csv
from fleetlake.sources.snapshots import flatten_snapshots, with_shape
from fleetlake.streaming.captures import read_days, stored_captures, write_days
from fleetlake.streaming.common import persisted

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PINGS_DDL = ("feed string, capture_timestamp timestamp, vehicle_id string, line string, latitude double, "
             "longitude double, speed double, timestamp_gps bigint, placa string, sentido string, "
             "trajeto string, raw_data string, capture_date date, epoch bigint")
# Times pass the state as microseconds, which no time zone can shift.
NUMBERED_DDL = "feed string, capture bigint, digest string, arrival bigint, seq bigint, is_new boolean, members array<bigint>"
RESPONSE = ["feed", "capture", "digest"]


class CaptureBatches(StatefulProcessor):
    """Numbers a feed's captures as they arrive and tells which batches to write.

    Emits a row per response with new content (``seq`` is its capture's place,
    from 1), and a row with ``members`` per batch whose file is due. The
    keys of one feed's responses in one micro-batch are sorted in memory; the
    source's ``maxFilesPerTrigger`` bounds them. Every call to the state takes its
    time, so batches are written to it once they hold all the captures at hand.
    """

    def __init__(self, n: int):
        self._n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._known = handle.getMapState("known", "capture bigint", "seq bigint, digests array<string>")
        self._batches = handle.getMapState("batches", "batch_index bigint", "members array<bigint>")
        self._last = handle.getValueState("last_batch", "captures bigint, held bigint, first_capture bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        feed, due, grown = key[0], set(), {}
        total = self._last.get()[0] if self._last.exists() else 0
        for r in sorted(rows, key=lambda r: (r.arrival, r.capture, r.snapshot_id)):
            place = self._known.getValue((r.capture,)) if self._known.containsKey((r.capture,)) else None
            if place and r.digest in place[1]:
                continue
            seq = place[0] if place else total + 1
            batch = (seq - 1) // self._n
            if not place:
                total = seq
                if batch not in grown:
                    grown[batch] = list(self._batches.getValue((batch,))[0]) if (seq - 1) % self._n else []
                grown[batch].append(r.capture)
            self._known.updateValue((r.capture,), (seq, [*(place[1] if place else []), r.digest]))
            due.add(batch)
            yield Row(feed=feed, capture=r.capture, digest=r.digest, arrival=r.arrival, seq=seq, is_new=not place, members=None)
        for batch, members in grown.items():
            self._batches.updateValue((batch,), (members,))
        if grown:
            newest = grown[max(grown)]
            self._last.update((total, len(newest), min(newest)))
        for batch in sorted(due):
            if batch < total // self._n:
                members = grown[batch] if batch in grown else list(self._batches.getValue((batch,))[0])
                yield Row(feed=feed, capture=None, digest=None, arrival=None, seq=None, is_new=False, members=members)


def number_captures(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """The stream of ``NUMBERED_DDL`` rows for a stream of feed responses, and
    beside them a row with the ``body`` of each response."""
    keyed = snapshots.withColumn("capture", F.unix_micros("capture_timestamp")).withColumn("digest", F.sha2("body", 256))
    usable = with_shape(keyed).where(F.col("pings") > 0).select(
        *RESPONSE, F.unix_micros("received_at").alias("arrival"), "snapshot_id")
    numbered = usable.groupBy("feed").transformWithState(CaptureBatches(n), NUMBERED_DDL, "append", "none")
    return numbered.unionByName(keyed.select(*RESPONSE, "body"), allowMissingColumns=True)


def start_batch_captures(snapshots: DataFrame, root: str, checkpoint: str, landing: str, n: int = 10,
                         available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Batch captures by count as responses stream in; each complete batch is
    written as one CSV file under ``landing``. An open batch rests in the
    state and is never written."""
    snapshots.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

    def process(numbered: DataFrame, epoch_id: int) -> None:
        spark = numbered.sparkSession
        capture = F.timestamp_micros("capture").alias("capture_timestamp")
        fresh = numbered.where("is_new").select("feed", capture, F.timestamp_micros("arrival").alias("arrival"), "seq")
        write_days(fresh.withColumn("capture_date", F.to_date("capture_timestamp")), f"{root}/captures", epoch_id)
        # A response that came twice in this micro-batch has two bodies but one place.
        responses = (numbered.where("body IS NOT NULL").select(*RESPONSE, "body")
                     .join(numbered.where("seq IS NOT NULL").select(*RESPONSE), RESPONSE, "left_semi").dropDuplicates(RESPONSE))
        pings = flatten_snapshots(responses.select("feed", capture, "body"), keep=["feed", "capture_timestamp"])
        write_days(pings.withColumn("capture_date", F.to_date("capture_timestamp")), f"{root}/pings", epoch_id)
        due = numbered.where("members IS NOT NULL").select(
            "feed", batch_file_name(F.timestamp_micros(F.array_max("members"))).alias("batch_file"), F.explode("members").alias("capture"))
        members = due.select("feed", "batch_file", capture)
        days = [r[0] for r in members.select(F.to_date("capture_timestamp")).distinct().collect()]  # at most n per batch
        if days:
            stored = read_days(spark, f"{root}/pings", PINGS_DDL, days).where(F.col("epoch") <= epoch_id)
            write_batches_csv(stored.drop("capture_date", "epoch").join(members, ["feed", "capture_timestamp"]), landing)

    w = number_captures(snapshots, n).writeStream.option("checkpointLocation", checkpoint).foreachBatch(persisted(process))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def stream_batches_result(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Every capture seen so far with its batch, place and completeness."""
    captures = stored_captures(spark, root)
    totals = captures.groupBy("feed").agg(F.max("seq").alias("_total"))
    batch = F.floor((F.col("seq") - 1) / n).cast("long")
    return (captures.join(totals, "feed")
            .select("feed", "capture_timestamp", batch.alias("batch_index"),
                    (((F.col("seq") - 1) % n) + 1).cast("long").alias("position"),
                    (batch < F.floor(F.col("_total") / n)).alias("is_complete")))


def stream_buffer_status(spark: SparkSession, checkpoint: str, as_of: Column, n: int = 10) -> DataFrame:
    """Per feed, its last batch as the stream's state holds it: the open one if
    it has captures, else the last complete one."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    last = spark.read.format("statestore").option("stateVarName", "last_batch").load(checkpoint)
    return last.select(F.col("key.feed").alias("feed"), F.col("value.held").alias("captures_count"),
                       F.lit(n).cast("long").alias("target_captures"),
                       whole_seconds_between(F.timestamp_micros("value.first_capture"), as_of).alias("elapsed_seconds"),
                       (F.col("value.held") == n).alias("is_complete"))
