"""Landed CSV files of any size as records, many tasks to a file.

A file is read in blocks, line by line. Whether a line begins a record depends
on whether a quoted field is still open, so on everything before it. But a line
has only two possible outcomes, one if it starts inside a quoted field and one if
it doesn't, and outcomes of successive lines combine. So each block is judged
for both cases at once, the blocks' outcomes are chained in one short pass per
file, and only records that span lines are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'
CLOSED_LINE = rf"^{FIELD}(?:,{FIELD})*+$"
CLOSING_LINE = rf'^(?:[^"]++|"")*+"[^,]*+(?:,{FIELD})*+$'


def _so_far(steps: DataFrame, order: WindowSpec) -> DataFrame:
    """``steps`` with ``if_outside`` and ``if_inside``, whether a quoted field is
    open after that step alone, replaced by the outcome of all steps up to it.

    A step that leads to the same either way settles the matter; from then on
    only steps that turn the state over count.
    """
    outside, inside = F.col("if_outside"), F.col("if_inside")
    steps = steps.withColumn("_turns", F.sum((outside & ~inside).cast("long")).over(order))
    settled = F.last(F.when(outside == inside, F.struct(outside.alias("open"), "_turns")), ignorenulls=True).over(order)
    steps = steps.withColumn("_settled", settled)
    odd = (F.col("_turns") - F.coalesce("_settled._turns", F.lit(0))) % 2 == 1
    return steps.withColumns({"if_outside": F.coalesce("_settled.open", F.lit(False)) != odd,
                              "if_inside": F.coalesce("_settled.open", F.lit(True)) != odd}).drop("_turns", "_settled")


def read_landed_records(spark: SparkSession, path: str, named: str = "") -> DataFrame:
    """``(file_path, start, record)`` for every data record of the files under
    ``path`` whose name contains ``named``, without their headers and blank lines.
    Within a file, ``start`` rises from record to record.

    Quoted newlines stay in their record. A quote that is never closed opens
    nothing: the lines after it are records of their own.
    """
    lines = spark.read.text(path, lineSep="\n").where(F.col("_metadata.file_name").contains(named)).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value")
    lines = lines.withColumns({"if_outside": ~F.col("value").rlike(CLOSED_LINE), "if_inside": ~F.col("value").rlike(CLOSING_LINE)})
    in_block = Window.partitionBy("file_path", "block").orderBy("line")
    lines = _so_far(lines, in_block)
    for case, at_start in (("if_outside", False), ("if_inside", True)):
        began = ~F.lag(case, 1, at_start).over(in_block)
        lines = lines.withColumn(f"start_{case}", F.max(F.when(began, F.col("line"))).over(in_block))

    in_file = Window.partitionBy("file_path").orderBy("block")
    blocks = lines.groupBy("file_path", "block").agg(F.min("line").alias("first_line"), F.max_by(F.struct(
        "if_outside", "if_inside", "start_if_outside", "start_if_inside"), "line").alias("end")).select("file_path", "block", "first_line", "end.*")
    blocks = _so_far(blocks, in_file).withColumn("opened", F.lag("if_outside", 1, False).over(in_file))
    start = F.struct("block", F.when(F.col("opened"), F.col("start_if_inside")).otherwise(F.col("start_if_outside")).alias("line"))
    blocks = blocks.withColumn("last_start", F.last(F.when(start["line"].isNotNull(), start), True).over(in_file))
    whole_file = Window.partitionBy("file_path")
    blocks = blocks.select(
        "file_path", "block", "opened", F.lag("last_start").over(in_file).alias("carried"),
        F.when(F.max_by("if_outside", "block").over(whole_file), F.max("last_start").over(whole_file)).alias("never_closed"),
        F.when(F.col("block") == F.min("block").over(whole_file), F.col("first_line")).alias("header"))

    begun = F.when(F.col("opened"), F.col("start_if_inside")).otherwise(F.col("start_if_outside"))
    placed = lines.join(blocks, ["file_path", "block"]).select(
        "file_path", "value", "header", F.struct("block", "line").alias("at"), "never_closed",
        F.coalesce(F.when(begun.isNotNull(), F.struct("block", begun.alias("line"))), F.col("carried")).alias("start"),
        F.when(F.col("opened"), F.col("if_inside")).otherwise(F.col("if_outside")).alias("open"))
    loose = F.coalesce(F.col("start") == F.col("never_closed"), F.lit(False))
    alone = loose | ((F.col("start") == F.col("at")) & ~F.col("open"))
    joined = placed.where(~alone).groupBy("file_path", "start").agg(
        F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"), F.max("header").alias("header"))
    records = placed.where(alone).select("file_path", F.col("at").alias("start"), "header", F.col("value").alias("record")).union(
        joined.select("file_path", "start", "header", F.array_join("parts.value", "\n")))
    return records.where("record NOT IN ('', '\r') AND NOT start.line <=> header").select("file_path", "start", "record")
