"""Gold refresh and row-check counts on the bronze ping stream.

Each epoch first stores its pings in the bronze store, by capture date, hour and
epoch, so a replay overwrites the same folders. Then:

* gold A: only the hours that the epoch touched are cleaned again from bronze,
  which is exact because silver A's deduplication key fixes the hour. Silver
  rests by hour without its wide columns, so the gold rows of the touched periods
  of day are derived from it just as in a full rebuild, and a day's gold is put
  together from its periods;
* gold B: a small per-line state (sums, counts, extremes and the distinct
  (line, vehicle) pairs) is merged with the epoch's partials into a new state
  version, and gold B is replaced whole from it;
* the check suite runs on the cleaned hours and refreshed days; failures
  warn, never stop;
* row checks: failure counts of the cleaned hours are rewritten.

Late rows for old dates simply touch those dates again; nothing is dropped.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.telemetry import BANDS_B, PERIODS_B, count_where
from fleetlake.operators import quality as q
from fleetlake.operators.clean import clean_chain_a, enrich_chain_b
from fleetlake.operators.metrics import line_metrics
from fleetlake.plans.checks import run_check_suite
from fleetlake.plans.sinks import write_gold_line_metrics, write_gold_line_summary
from fleetlake.schemas import BRONZE_TABLE_DDL, GOLD_A_COLUMNS, GOLD_A_DDL, GOLD_B_COLUMNS
from fleetlake.session import read_if_stored, small_reads
from fleetlake.streaming.captures import NULL_PARTITION
from fleetlake.streaming.common import persisted, previous_state, write_state


Hour = tuple[date | None, int | None]
PERIOD_HOURS = 6  # every period of day is as long and starts at a multiple of it
GOLD_INPUTS = ["vehicle_id", "line", "latitude", "longitude", "speed_kmh", "speed_category", "period_of_day", "capture_date", "capture_hour"]
GOLD_INPUTS_DDL = ("vehicle_id string, line string, latitude double, longitude double, speed_kmh double, speed_category string, "
                   "period_of_day string, capture_date date, capture_hour bigint")


def _touched_hours(batch: DataFrame) -> list[Hour]:
    """Distinct capture dates and hours of one epoch: a handful of values."""
    return [tuple(r) for r in batch.select(F.to_date("capture_timestamp"), F.hour("capture_timestamp")).distinct().collect()]


def _store_bronze(batch: DataFrame, path: str, epoch_id: int) -> None:
    """Append one epoch's pings to the bronze store, laid out as
    ``capture_date=<day>/capture_hour=<hour>/epoch=<id>``; the dynamic overwrite
    of exactly those partitions makes a replayed epoch rewrite its own files only.

    A writer sorts its rows by folder. The source gives a large landed file to one
    task, so rows are first dealt out by hour into parts of even, bounded size."""
    (batch.withColumn("capture_date", F.to_date("capture_timestamp"))
          .withColumn("capture_hour", F.hour("capture_timestamp"))
          .hint("rebalance", "capture_date", "capture_hour")
          .withColumn("epoch", F.lit(epoch_id).cast("long"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("capture_date", "capture_hour", "epoch").parquet(path))


def _bronze_in(spark: SparkSession, bronze_path: str, hours: list[Hour]) -> DataFrame:
    """Stored bronze rows captured in ``hours``. Only those hours' directories
    are listed and read, however long the store's history."""
    dirs = [f"{bronze_path}/capture_date={NULL_PARTITION if day is None else day.isoformat()}"
            f"/capture_hour={NULL_PARTITION if hour is None else hour}" for day, hour in hours]
    return (spark.read.schema(BRONZE_TABLE_DDL + ", capture_date date, capture_hour int, epoch bigint")
                 .option("basePath", bronze_path).parquet(*dirs)
                 .drop("capture_date", "capture_hour", "epoch"))


def _silver_of_periods(spark: SparkSession, path: str, hours: list[Hour]) -> DataFrame:
    """The stored silver rows of every period of day that ``hours`` touch."""
    days = {NULL_PARTITION if day is None else day.isoformat() for day, _ in hours}
    near = {str(h) for _, hour in hours if hour is not None for h in range(hour - hour % PERIOD_HOURS, hour - hour % PERIOD_HOURS + PERIOD_HOURS)}
    if any(hour is None for _, hour in hours):
        near.add(NULL_PARTITION)
    folders = f"{path}/capture_date={{{','.join(sorted(days))}}}/capture_hour={{{','.join(sorted(near))}}}"
    stored = read_if_stored(spark.read.schema(GOLD_INPUTS_DDL).option("basePath", path), folders)
    return spark.createDataFrame([], GOLD_INPUTS_DDL) if stored is None else stored


# ------------------------------------------------------------ gold B state

def line_partials(silver_b: DataFrame) -> DataFrame:
    """Mergeable per-line partial aggregates of silver B."""
    stopped, slow, moderate, fast = BANDS_B
    morning, afternoon, night, small_hours = PERIODS_B
    band, period, direction = F.col("speed_category"), F.col("period_of_day"), F.col("sentido")
    return silver_b.groupBy(F.col("line").alias("linha")).agg(
        F.sum("speed_kmh").alias("speed_sum"), F.count("speed_kmh").alias("speed_n"),
        F.max("speed_kmh").alias("speed_max"), F.min("speed_kmh").alias("speed_min"),
        F.max("timestamp").alias("ultima_atualizacao"),
        F.sum("latitude").alias("lat_sum"), F.count("latitude").alias("lat_n"),
        F.sum("longitude").alias("lon_sum"), F.count("longitude").alias("lon_n"),
        count_where(band == stopped).alias("veiculos_parados"),
        count_where(band == slow).alias("veiculos_lentos"),
        count_where(band == moderate).alias("veiculos_moderados"),
        count_where(band == fast).alias("veiculos_rapidos"),
        count_where(period == morning).alias("registros_manha"),
        count_where(period == afternoon).alias("registros_tarde"),
        count_where(period == night).alias("registros_noite"),
        count_where(period == small_hours).alias("registros_madrugada"),
        count_where(direction == "ida").alias("registros_ida"),
        count_where(direction == "volta").alias("registros_volta"),
        F.count(F.lit(1)).alias("total_registros"),
    )


_SUMMED = ["speed_sum", "speed_n", "lat_sum", "lat_n", "lon_sum", "lon_n", "veiculos_parados", "veiculos_lentos",
           "veiculos_moderados", "veiculos_rapidos", "registros_manha", "registros_tarde", "registros_noite",
           "registros_madrugada", "registros_ida", "registros_volta", "total_registros"]


def merge_partials(a: DataFrame, b: DataFrame) -> DataFrame:
    both = a.unionByName(b)
    return both.groupBy("linha").agg(
        *[F.sum(c).alias(c) for c in _SUMMED],
        F.max("speed_max").alias("speed_max"), F.min("speed_min").alias("speed_min"),
        F.max("ultima_atualizacao").alias("ultima_atualizacao"))


def summary_from_state(partials: DataFrame, pairs: DataFrame, processed_at: Column) -> DataFrame:
    vehicles = pairs.groupBy("linha").agg(F.count("vehicle_id").alias("total_veiculos"))
    p = partials.join(vehicles, "linha", "left")
    return p.select(
        "linha", F.coalesce("total_veiculos", F.lit(0)).alias("total_veiculos"),
        F.round(F.try_divide("speed_sum", "speed_n"), 2).alias("velocidade_media_kmh"),
        F.round("speed_max", 2).alias("velocidade_maxima_kmh"),
        F.round("speed_min", 2).alias("velocidade_minima_kmh"),
        "ultima_atualizacao",
        F.round(F.try_divide("lat_sum", "lat_n"), 6).alias("latitude_media"),
        F.round(F.try_divide("lon_sum", "lon_n"), 6).alias("longitude_media"),
        *[F.col(c).cast("long").alias(c) for c in _SUMMED[6:]],
        processed_at.alias("processado_em"),
    ).select(*GOLD_B_COLUMNS)


# ------------------------------------------------------------------ stream

def refresh_gold(batch: DataFrame, epoch_id: int, root: str, as_of: datetime | None = None) -> None:
    """Add one epoch's pings to bronze and to both gold tables, then run the
    checks. Doing an epoch again changes nothing."""
    bronze_path, gold_a_path, gold_b_path = f"{root}/bronze", f"{root}/gold_line_metrics", f"{root}/gold_line_summary"
    spark = batch.sparkSession
    _store_bronze(batch, bronze_path, epoch_id)
    hours = _touched_hours(batch)
    if not hours:
        return
    stamp = F.current_timestamp()
    silver_a = clean_chain_a(_bronze_in(spark, bronze_path, hours))
    with small_reads(spark):
        (silver_a.select(*GOLD_INPUTS).repartition("capture_date", "capture_hour").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("capture_date", "capture_hour").parquet(f"{root}/silver"))
    touched = _silver_of_periods(spark, f"{root}/silver", hours)
    days = list({day for day, _ in hours})
    (line_metrics(touched, stamp).withColumn("day", F.col("date_partition")).withColumn("part", F.floor(F.col("first_hour") / PERIOD_HOURS))
     .repartition("day", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "part").parquet(f"{root}/gold_periods"))
    of_days = F.col("day").isin([d for d in days if d is not None]) | (F.col("day").isNull() & F.lit(None in days))
    write_gold_line_metrics(spark.read.schema(GOLD_A_DDL + ", day date, part int").parquet(f"{root}/gold_periods").where(of_days),
                            gold_a_path, dynamic=True)

    silver_b = enrich_chain_b(batch, stamp)
    partials = line_partials(silver_b)
    pairs = silver_b.where(F.col("vehicle_id").isNotNull()).select(F.col("line").alias("linha"),
                                                                   "vehicle_id").distinct()
    prev_p, slot_p = previous_state(spark, f"{root}/state_partials", epoch_id)
    prev_v, slot_v = previous_state(spark, f"{root}/state_pairs", epoch_id)
    if prev_p is not None:
        partials = merge_partials(prev_p, partials)
    if prev_v is not None:
        pairs = prev_v.unionByName(pairs).distinct()
    state_p = write_state(partials, f"{root}/state_partials", epoch_id, slot_p)
    state_v = write_state(pairs, f"{root}/state_pairs", epoch_id, slot_v, one_file=False)
    write_gold_line_summary(summary_from_state(state_p, state_v, stamp), gold_b_path)

    stored_a = spark.read.schema(GOLD_A_DDL).parquet(gold_a_path)
    refreshed = stored_a.where(F.col("date_partition").isin([d for d in days if d is not None])
                               | (F.col("date_partition").isNull() if None in days else F.lit(False)))
    with small_reads(spark):
        run_check_suite(spark, silver_a, refreshed, as_of or datetime.now(timezone.utc),
                        f"{root}/check_failures/epoch={epoch_id}", q.silver_group_totals(touched))


def start_refresh_gold(pings: DataFrame, root: str, checkpoint: str, as_of: datetime | None = None,
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    def process(batch: DataFrame, epoch_id: int) -> None:
        refresh_gold(batch, epoch_id, root, as_of)

    w = pings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(persisted(process))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def stored_line_metrics(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(GOLD_A_DDL).parquet(f"{root}/gold_line_metrics").select(*GOLD_A_COLUMNS)


def stored_line_summary(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/gold_line_summary").select(*GOLD_B_COLUMNS)


# -------------------------------------------------------------- row checks

def row_check_facts(silver: DataFrame, as_of: Column) -> DataFrame:
    """Per (date, hour, check): failing rows for row checks, and each offending value
    for accepted-value checks (those count distinct values)."""
    preds = q.silver_row_predicates(as_of)
    counts = [count_where(p).alias(n) for n, p in preds.items() if not n.startswith("accepted_")]
    names = [n for n in preds if not n.startswith("accepted_")]
    hour = ["capture_date", "capture_hour"]
    stacked = silver.groupBy(*hour).agg(*counts).select(*hour, F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("failures")) for n in names
    ])).alias("c")).select("c.check_name", "c.failures", F.lit(None).cast("string").alias("value"), *hour)
    parts = [stacked]
    for n, p in preds.items():
        if n.startswith("accepted_"):
            c = n[len("accepted_"):]
            parts.append(silver.where(p).select(F.lit(n).alias("check_name"), F.lit(0).cast("long").alias("failures"),
                                                F.col(c).cast("string").alias("value"), *hour).distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_row_checks(pings: DataFrame, root: str, checkpoint: str, as_of: datetime,
                     available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    bronze_path, facts_path = f"{root}/bronze", f"{root}/row_check_facts"
    when = F.lit(as_of).cast("timestamp")

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        _store_bronze(batch, bronze_path, epoch_id)
        hours = _touched_hours(batch)
        if not hours:
            return
        silver = clean_chain_a(_bronze_in(spark, bronze_path, hours))
        with small_reads(spark):
            (row_check_facts(silver, when).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("capture_date", "capture_hour").parquet(facts_path))

    w = pings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(persisted(process))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def row_check_counts(spark: SparkSession, root: str, as_of: datetime) -> DataFrame:
    """(check_name, failures) over all dates seen so far."""
    facts = spark.read.parquet(f"{root}/row_check_facts")
    rows = facts.where(F.col("value").isNull()).groupBy("check_name").agg(F.sum("failures").cast("long").alias("failures"))
    names = [n for n in q.silver_row_predicates(F.lit(as_of).cast("timestamp")) if n.startswith("accepted_")]
    acc = (spark.createDataFrame([(n,) for n in names], "check_name string")
           .join(facts.where(F.col("check_name").startswith("accepted_")).groupBy("check_name")
                 .agg(F.count_distinct("value").alias("failures")), "check_name", "left")
           .select("check_name", F.coalesce("failures", F.lit(0)).cast("long").alias("failures")))
    return rows.unionByName(acc)
