import pytest

from fleetlake.operators.clean import SILVER_A_SQL, SILVER_B_SQL
from fleetlake.operators.metrics import band_shares_sql, line_metrics_sql, line_summary_sql
from fleetlake.plans import layers
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


def test_silver_a_matches_sql(spark, sf_small, con):
    assert_same_rows(layers.silver_a(spark, sf_small), con, SILVER_A_SQL)


def test_silver_b_matches_sql(spark, sf_small, con):
    assert_same_rows(layers.silver_b(spark, sf_small), con, SILVER_B_SQL)


def test_gold_a_matches_sql(spark, sf_small, con):
    # Means may differ by one unit in the last kept place where summation order
    # crosses a rounding boundary.
    assert_same_rows(layers.gold_a(spark, sf_small), con, line_metrics_sql(SILVER_A_SQL), abs_tol=0.0100001)


def test_gold_b_matches_sql(spark, sf_small, con):
    assert_same_rows(layers.gold_b(spark, sf_small), con, line_summary_sql(SILVER_B_SQL), abs_tol=0.0100001)


def test_band_shares_matches_sql(spark, sf_small, con):
    assert_same_rows(layers.band_shares(spark, sf_small), con, band_shares_sql(SILVER_A_SQL), abs_tol=0.0100001)
