"""Row-by-row streams: snapshot ingest into bronze, and silver B.

Both are stateless projections, so Spark's file sink with a checkpoint gives
exactly-once appends across stops and restarts; nothing is dropped for
lateness because there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.operators.clean import enrich_chain_b
from fleetlake.sources.snapshots import flatten_snapshots


def start_snapshot_ingest(snapshots: DataFrame, bronze_path: str, checkpoint: str,
                          available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Flatten a stream of landed responses into pings appended to ``bronze_path``."""
    pings = flatten_snapshots(snapshots)
    w = (pings.writeStream.format("parquet").option("path", bronze_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def start_enrich_chain_b(pings: DataFrame, silver_path: str, checkpoint: str,
                         available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Silver B appended as bronze pings arrive; ``processed_at`` is the time
    of the row's micro-batch."""
    silver = enrich_chain_b(pings, F.current_timestamp())
    w = (silver.writeStream.format("parquet").option("path", silver_path)
               .option("checkpointLocation", checkpoint).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()
