"""Second runs into the same folders, and data that can't be read."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlake.plans.checks import quality_check_suite
from fleetlake.plans.checks import vehicle_id_type
from fleetlake.plans.gold import gold_for_date_range
from fleetlake.plans.layers import gold_a
from fleetlake.session import checkpoint_root, read_if_stored
from fleetlake.streaming.common import previous_state, write_state


def test_unreadable_state_is_raised_not_taken_for_none(spark, tmp_path):
    path = f"{tmp_path}/state"
    assert previous_state(spark, path, 1) == (None, 0)
    write_state(spark.range(3), path, 0, 0)
    for name in os.listdir(f"{path}/slot=0"):
        if name.endswith(".parquet"):
            with open(f"{path}/slot=0/{name}", "wb") as file:  # deliberately corrupted for the test
                file.write(b"not parquet")
    with pytest.raises(Exception):
        previous_state(spark, path, 1)


def test_recovered_check_leaves_no_failures_and_no_copy(spark, sf_tiny, tmp_path):
    failures = f"{tmp_path}/failures"
    late = quality_check_suite(spark, sf_tiny, "2030-01-01T00:00:00+00:00", failures)
    failed = {f"{r.table_name}_{r.check_name}" for r in late.collect() if r.failures}
    newest = spark.read.parquet(f"{sf_tiny}/gps_pings.parquet").agg(F.max("capture_timestamp")).first()[0]
    now = quality_check_suite(spark, sf_tiny, newest.isoformat() + "+00:00", failures)
    passed = {f"{r.table_name}_{r.check_name}" for r in now.collect() if not r.failures}
    assert failed & passed
    for name in failed & passed:
        assert read_if_stored(spark.read, f"{failures}/{name}").count() == 0
    copies = f"{checkpoint_root(spark).removeprefix('file:')}/fleetlake/checked_silver"
    assert not os.path.isdir(copies) or not os.listdir(copies)


def test_vehicle_id_type_is_read_from_the_stored_files(spark, sf_tiny, tmp_path):
    assert vehicle_id_type(spark, sf_tiny).count() == 0
    pings = spark.read.parquet(f"{sf_tiny}/gps_pings.parquet").limit(5)
    pings.withColumn("vehicle_id", F.crc32("vehicle_id")).write.parquet(f"{tmp_path}/gps_pings.parquet")
    assert [tuple(r) for r in vehicle_id_type(spark, str(tmp_path)).collect()] == [("vehicle_id", "string", "bigint")]
