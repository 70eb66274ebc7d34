"""Stream plumbing shared by the streaming jobs: file sources, run-to-idle
triggers and idempotent per-epoch writes.

Every streaming job keeps its progress in a checkpoint folder and writes its
output so that replaying an epoch rewrites the same files: either an append
sink Spark commits exactly once, or a ``foreachBatch`` writer that overwrites
the epoch's own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.session import read_if_stored


def file_stream(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files landing under ``path``, read with a fixed schema,
    oldest files first."""
    reader = spark.readStream.format(fmt).schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def response_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of feed responses landing as one file each under ``path``,
    with feed, capture time and receipt time taken from each file (see
    ``sources.snapshots.read_landed_responses``)."""
    from fleetlake.sources.snapshots import responses_from_text
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return responses_from_text(reader.load(path))


def run_until_idle(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input; re-raise failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def persisted(process):
    """Wrap a ``foreachBatch`` function so the micro-batch is cached while the
    function runs (it feeds several writes) and released afterwards."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            process(batch, epoch_id)
        finally:
            batch.unpersist()

    return run


def write_epoch(df: DataFrame, path: str, epoch_id: int, partition_cols: list[str] | None = None) -> None:
    """Write one epoch's rows under ``<path>/epoch=<id>``; a replayed epoch
    overwrites its own folder, so the output stays exactly-once."""
    w = df.write.mode("overwrite")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(f"{path}/epoch={epoch_id}")


SLOTS = (0, 1)


def previous_state(spark: SparkSession, path: str, epoch_id: int) -> tuple[DataFrame | None, int]:
    """The newest state written before ``epoch_id`` and the slot to write next.

    State lives in two slots. Each epoch reads the slot holding the newest
    earlier state and overwrites the other one, so a failed or replayed epoch
    always finds its input intact, and the stored state never grows with the
    number of epochs. An empty state is still a state: every write carries a
    marker row with its epoch. Both slots are read in one scan.
    """
    df = read_if_stored(spark.read.option("basePath", path), f"{path}/slot={{{','.join(map(str, SLOTS))}}}")
    if df is None:
        return None, SLOTS[0]
    latest = (df.where(F.col("_epoch") < epoch_id).groupBy("slot").agg(F.max("_epoch").alias("e"))
              .orderBy(F.col("e").desc()).limit(1).collect())
    if not latest:
        return None, SLOTS[0]
    slot, e = latest[0]["slot"], latest[0]["e"]
    best = df.where((F.col("slot") == slot) & (F.col("_epoch") == e) & ~F.col("_marker"))
    return best.drop("_epoch", "_marker", "slot"), 1 - slot


def write_state(df: DataFrame, path: str, epoch_id: int, slot: int, one_file: bool = True) -> DataFrame:
    """Overwrite ``slot`` with ``df`` as the state of ``epoch_id``; returns it
    re-read. Most states are small by design (a row per feed, per open capture,
    per outage or per line) and take a single file; ``one_file=False`` is for
    those that grow with the fleet."""
    target = f"{path}/slot={slot}"
    marker = df.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    rows = df.withColumn("_marker", F.lit(False)).unionByName(marker.withColumn("_marker", F.lit(True)))
    rows = rows.withColumn("_epoch", F.lit(epoch_id).cast("long"))
    (rows.repartition(1) if one_file else rows).write.mode("overwrite").parquet(target)
    return (df.sparkSession.read.parquet(target).where(~F.col("_marker"))
            .drop("_epoch", "_marker"))
