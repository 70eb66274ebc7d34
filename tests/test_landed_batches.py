"""Batches landed under dated names, delivery with refusals, and compaction."""

import os
from collections import Counter
from datetime import timedelta
from fleetlake.plans import compaction
from fleetlake.schemas import BRONZE_TABLE_DDL
from fleetlake.sources.tables import bronze
from tests.fixtures import DAY


def csv_names(root):
    return sorted(f for _, _, names in os.walk(root) for f in names if f.endswith(".csv"))


def test_repeated_files_are_left_out(spark, tmp_path):
    # Made-up pings; a file repeats another if its distinct rows are the same.
    def ping(file, vehicle, speed=1.0, time=DAY):
        return (time, vehicle, None, 0.0, 1.0, speed, None, "", None, "t", "r", file)
    nan, zero = float("nan"), -0.0
    rows = [ping("b", "v", nan), ping("b", "w", 0.0), ping("a", "w", zero), ping("a", "v", nan), ping("a", "v", nan),
            ping("c", "v", nan), ping("d", " v", nan), ping("d", "w", 0.0), ping("e", "v", nan, None),
            ping("f", "v", nan, DAY + timedelta(microseconds=1))]
    spark.createDataFrame(rows, BRONZE_TABLE_DDL).write.parquet(f"{tmp_path}/gps_pings.parquet")
    for _ in range(2):
        got = compaction.compact_bronze_files(spark, str(tmp_path), f"{tmp_path}/store").collect()
        assert {r.source_file: (r.pings, r.repeat_of) for r in got} == {
            "a": (3, None), "b": (2, "a"), "c": (1, None), "d": (2, None), "e": (1, None), "f": (1, None)}
        stored = spark.read.parquet(f"{tmp_path}/store")
        kept = bronze(spark, str(tmp_path)).where("source_file != 'b'")
        assert Counter(map(str, stored.select(kept.columns).collect())) == Counter(map(str, kept.collect()))
