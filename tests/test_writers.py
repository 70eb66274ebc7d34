"""How stored and landed files are laid out and named."""

from datetime import datetime, timezone

import pytest
from fleetlake.schemas import BRONZE_TABLE_DDL
from fleetlake.streaming.gold import _store_bronze


def test_bronze_is_dealt_out_by_hour_before_it_is_stored(spark, tmp_path):
    rows = [(datetime(2025, 10, 6, hour, minute, tzinfo=timezone.utc), "000001", "10", -22.9, -43.2, 1.0, 1, "", "", "", "{}", "a.csv")
            for hour in (7, 8) for minute in range(40)]
    _store_bronze(spark.createDataFrame(rows, BRONZE_TABLE_DDL).repartition(8), f"{tmp_path}/bronze", 0)
    assert len(list((tmp_path / "bronze").rglob("part-*.parquet"))) == 2
    assert spark.read.parquet(f"{tmp_path}/bronze").count() == len(rows)
