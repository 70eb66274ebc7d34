import pytest

from fleetlake.operators import quality as q
from fleetlake.operators.clean import SILVER_A_SQL
from fleetlake.operators.reports import over_silver
from fleetlake.plans import checks
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


@pytest.mark.parametrize("job,sql", [
    (checks.not_null_silver, q.NOT_NULL_SILVER_SQL),
    (checks.speed_anomalies, q.SPEED_ANOMALIES_SQL),
    (checks.unique_row_hash, q.UNIQUE_ROW_HASH_SQL),
    (checks.coordinate_integrity_bronze, q.COORDINATE_INTEGRITY_BRONZE_SQL),
    (checks.unique_gold_key, q.UNIQUE_GOLD_KEY_SQL),
    (checks.gold_reconciliation_strict, q.GOLD_RECONCILIATION_STRICT_SQL),
])
def test_check_matches_sql(spark, sf_small, con, job, sql):
    assert_same_rows(job(spark, sf_small), con, over_silver(SILVER_A_SQL, sql))
