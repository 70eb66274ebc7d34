"""Queries that depend on a run time, compared with DuckDB at fixed times."""

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import quality as q
from fleetlake.operators import reports as r
from fleetlake.operators.clean import SILVER_A_SQL, clean_chain_a
from fleetlake.plans import checks, reports
from tests.fixtures import boundary_bronze
from tests.oracle import assert_same_rows, duck

# One time inside the data, one a day after its last capture, one long after.
TIMES = ["2025-10-20 12:00:00", "2025-11-03 08:00:00", "2026-01-01 00:00:00"]


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


@pytest.mark.parametrize("as_of", TIMES)
def test_time_dependent_queries(spark, sf_small, con, as_of):
    def sql(body):
        return r.over_silver(SILVER_A_SQL, body.format(as_of=as_of + "+00"))
    assert_same_rows(reports.gold_lag(spark, sf_small, as_of), con, sql(r.GOLD_LAG_SQL_BODY))
    assert_same_rows(checks.temporal_consistency(spark, sf_small, as_of), con,
                     sql(q.TEMPORAL_CONSISTENCY_SQL_BODY))
    assert_same_rows(checks.recent_data(spark, sf_small, as_of), con, sql(q.RECENT_DATA_SQL_BODY))
    assert_same_rows(reports.pings_since_yesterday(spark, sf_small, as_of), con, sql(r.PINGS_SINCE_SQL_BODY))


def test_vehicle_id_type_reports_a_non_string_column(spark):
    silver = clean_chain_a(boundary_bronze(spark))
    assert q.vehicle_id_type(silver, spark).count() == 0
    numeric = silver.withColumn("vehicle_id", F.length("vehicle_id").cast("bigint"))
    rows = q.vehicle_id_type(numeric, spark).collect()
    assert [(x.column_name, x.expected_type, x.actual_type) for x in rows] == [("vehicle_id", "string", "bigint")]


@pytest.mark.parametrize("day", ["2025-10-06", "2025-10-08", "2025-10-12", "2025-11-01"])
def test_one_day_reconciliation(spark, sf_small, con, day):
    sql = r.over_silver(SILVER_A_SQL, q.GOLD_RECONCILIATION_SQL_BODY.format(test_date=f"DATE '{day}'"))
    assert_same_rows(checks.gold_reconciliation(spark, sf_small, day), con, sql)
