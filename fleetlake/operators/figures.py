"""Daily line figures that need a second look: those that late files changed
after they were reported, and those outside a line's usual range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.telemetry import CITY_BOX, Box, count_where, nan_to_null, period_of_day
from fleetlake.operators.clean import SILVER_A_KEY, chain_a_valid, newest_fix_order

JUDGED_MEASURES = ["total_vehicles", "total_observations", "avg_speed_kmh"]


def gold_restatements(bronze: DataFrame, files: DataFrame, hours: int = 2, speed_change: float = 0.1,
                      box: Box = CITY_BOX) -> DataFrame:
    """Line figures whose first report, ``hours`` after the day's end, differs
    from today's because files were stored later.

    A file missing from ``files``, or listed without a time, counts as stored in
    time; one listed repeatedly counts from its first time. Only days that a late
    file touches are computed again. One shuffle finds the newest fix both among
    all pings and among those in time.
    """
    stored = files.where("file_path IS NOT NULL").groupBy(F.col("file_path").alias("source_file")).agg(F.min("modified_at").alias("stored_at"))
    date = F.to_date("capture_timestamp")
    reported_at = F.date_add(date, 1).cast("timestamp") + F.make_dt_interval(hours=F.lit(hours))
    rows = bronze.where(chain_a_valid(box) & F.col("capture_timestamp").isNotNull()).join(stored, "source_file", "left").select(
        *SILVER_A_KEY, "line", "speed", "timestamp_gps", "raw_data", date.alias("date_partition"),
        F.coalesce(F.col("stored_at") > reported_at, F.lit(False)).alias("late"))
    rows = rows.join(rows.where("late").select("date_partition").distinct(), "date_partition", "left_semi")
    newest = Window.partitionBy(*SILVER_A_KEY).orderBy(*newest_fix_order())
    newest_in_time = Window.partitionBy(*SILVER_A_KEY, "late").orderBy(*newest_fix_order())
    kept = rows.withColumn("current", F.row_number().over(newest) == 1).withColumn(
        "first", ~F.col("late") & (F.row_number().over(newest_in_time) == 1)).where("current OR first")
    speed = nan_to_null("speed")
    figures = kept.groupBy("date_partition", "line", period_of_day(F.col("capture_timestamp")).alias("period_of_day")).agg(*[
        figure for report in ("first", "current") for figure in (
            F.count_distinct(F.when(F.col(report), F.col("vehicle_id"))).alias(f"{report}_vehicles"),
            count_where(F.col(report)).alias(f"{report}_observations"),
            F.avg(F.when(F.col(report), speed)).alias(f"{report}_speed"))])
    first, current = F.col("first_speed"), F.col("current_speed")
    changed = ((F.col("first_vehicles") != F.col("current_vehicles")) | (F.col("first_observations") != F.col("current_observations"))
               | (first.isNull() != current.isNull()) | F.coalesce(F.abs(first - current) > speed_change, F.lit(False)))
    return figures.where(changed).select(
        "date_partition", "line", "period_of_day", "first_vehicles", "current_vehicles", "first_observations", "current_observations",
        F.round(first, 2).alias("first_avg_speed_kmh"), F.round(current, 2).alias("current_avg_speed_kmh"))


def unusual_line_figures(gold: DataFrame, reach: float = 1.5) -> DataFrame:
    """Figures more than ``reach`` interquartile ranges outside the quartiles of
    their line, period of day and measure over all days. A group holds one value a day."""
    value = "percentile_disc({}) WITHIN GROUP (ORDER BY value) OVER (PARTITION BY line, period_of_day, measure)"
    figures = gold.where("date_partition IS NOT NULL").select("date_partition", "line", "period_of_day", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in JUDGED_MEASURES])).alias("figure"))
    figures = figures.select("date_partition", "line", "period_of_day", "figure.*").where("value IS NOT NULL")
    quartiles = figures.withColumn("q1", F.expr(value.format(0.25))).withColumn("q3", F.expr(value.format(0.75)))
    spread = reach * (F.col("q3") - F.col("q1"))
    return quartiles.select("date_partition", "line", "period_of_day", "measure", "value", (F.col("q1") - spread).alias("usual_low"),
                            (F.col("q3") + spread).alias("usual_high")).where("value < usual_low OR value > usual_high")
