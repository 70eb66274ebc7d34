"""One bronze store by day out of many small landed files, each content once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.schemas import BRONZE_TABLE_DDL
from fleetlake.session import work_dir
from fleetlake.sources.tables import bronze


def row_digest(df: DataFrame, skip: str) -> Column:
    """SHA-256 of a row's values but ``skip``; NULL, NaN and equal zeros agree."""
    exact = {"timestamp": F.unix_micros, "double": lambda c: F.col(c) + F.lit(0.0)}
    return F.sha2(F.to_json(F.struct(*[exact.get(kind, F.col)(name).alias(name) for name, kind in df.dtypes if name != skip])), 256)


def repeated_files(pings: DataFrame) -> DataFrame:
    """(source_file, pings, repeat_of) per file: ``repeat_of`` is the first file
    by name with the same set of distinct rows, NULL for that file itself.

    Rows are reduced to digests before the shuffle, and each file's set to two
    hashes and a count, so a file of any size is spread over all tasks.
    """
    rows = pings.select("source_file", row_digest(pings, "source_file").alias("digest")).groupBy("source_file", "digest").agg(
        F.count("*").alias("times"))
    files = rows.groupBy("source_file").agg(
        F.sum("times").alias("pings"), F.count("*").alias("distinct_rows"),
        *[F.bit_xor(F.xxhash64(F.lit(i), "digest")).alias(f"hash{i}") for i in range(2)])
    first = F.min("source_file").over(Window.partitionBy("distinct_rows", "hash0", "hash1"))
    return files.withColumn("first", first).select(
        "source_file", "pings", F.when(F.col("first") != F.col("source_file"), F.col("first")).alias("repeat_of"))


def compact_bronze_files(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write all rows of files that repeat no other to ``store``, split by capture
    date, and tell what became of each file. A run replaces the store."""
    pings = bronze(spark, tables_dir)
    files = repeated_files(pings)
    kept = pings.join(files.where("repeat_of IS NULL"), "source_file", "left_semi")
    # Rebalancing merges small partitions and splits a day too large for one file.
    (kept.select(*[c.split()[0] for c in BRONZE_TABLE_DDL.split(", ")], F.to_date("capture_timestamp").alias("capture_date"))
     .hint("rebalance", "capture_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("capture_date")
     .parquet(store or work_dir(spark, "compacted_bronze")))
    return files
