from pyspark.sql import functions as F

from fleetlake.operators.clean import clean_chain_a, enrich_chain_b
from fleetlake.operators.metrics import line_metrics, line_summary
from fleetlake.schemas import GOLD_A_COLUMNS, GOLD_B_COLUMNS, SILVER_A_COLUMNS, SILVER_B_COLUMNS
from tests.fixtures import boundary_bronze


def _by_raw(df):
    return {r["raw_data"]: r for r in df.collect()}


def test_silver_a_boundary_rows(spark):
    silver = clean_chain_a(boundary_bronze(spark))
    assert silver.columns == SILVER_A_COLUMNS
    rows = _by_raw(silver)
    kept = {raw.split('"')[3] for raw in rows}
    assert kept == {"r1", "r3", "r4", "r5", "r6", "r7", "r10", "r11", "r12", "r13"}
    expect = {
        "r1": ("Parado", "Manhã"), "r3": ("Lento", "Manhã"), "r4": ("Parado", "Manhã"),
        "r5": ("Normal", "Manhã"), "r6": ("Parado", "Manhã"), "r7": ("Normal", "Tarde"),
        "r10": ("Desconhecido", "Noite"), "r11": ("Desconhecido", "Noite"),
        "r12": ("Rápido", "Madrugada"), "r13": ("Rápido", "Madrugada"),
    }
    for raw, row in rows.items():
        name = raw.split('"')[3]
        assert (row["speed_category"], row["period_of_day"]) == expect[name]
        assert row["day_of_week"] == 2 and row["is_valid_location"] is True
        assert len(row["row_hash"]) == 32


def test_silver_b_boundary_rows(spark):
    silver = enrich_chain_b(boundary_bronze(spark))
    assert silver.columns == SILVER_B_COLUMNS
    got = {r["placa"][1:]: (r["speed_category"], r["period_of_day"]) for r in silver.collect()}
    assert got == {
        "r1": ("parado", "manha"), "r2": ("lento", "manha"), "r3": ("moderado", "manha"),
        "r4": ("parado", "manha"), "r5": ("rapido", "manha"), "r6": ("parado", "manha"),
        "r7": ("rapido", "tarde"), "r8": ("moderado", "tarde"), "r9": ("lento", "tarde"),
        "r10": ("rapido", "noite"), "r11": ("lento", "noite"), "r14": ("rapido", "tarde"),
    }


def test_gold_a_boundary_rows(spark):
    gold = line_metrics(clean_chain_a(boundary_bronze(spark)))
    assert gold.columns == GOLD_A_COLUMNS
    rows = {(r["line"], r["period_of_day"]): r for r in gold.collect()}
    r22 = rows[("22", "Manhã")]
    assert (r22.total_vehicles, r22.total_observations, r22.avg_speed_kmh, r22.stddev_speed_kmh) == (2, 5, 14.0, 21.91)
    assert (r22.vehicles_stopped, r22.vehicles_slow, r22.vehicles_normal, r22.vehicles_fast) == (3, 1, 1, 0)
    assert r22.pct_vehicles_stopped == 150.0
    r35 = rows[("35", "Tarde")]
    assert (r35.total_vehicles, r35.total_observations, r35.avg_speed_kmh, r35.stddev_speed_kmh) == (1, 1, 40.0, None)
    r50 = rows[("50", "Noite")]
    assert (r50.total_observations, r50.avg_speed_kmh, r50.vehicles_stopped + r50.vehicles_fast) == (2, -1.0, 0)
    assert rows[("0", "Madrugada")].vehicles_fast == 1
    assert rows[(None, "Madrugada")].max_speed_kmh == 121.0
    assert len(rows) == 5


def test_gold_b_boundary_rows(spark):
    gold = line_summary(enrich_chain_b(boundary_bronze(spark)))
    assert gold.columns == GOLD_B_COLUMNS
    rows = {r["linha"]: r for r in gold.collect()}
    assert set(rows) == {"22", "35", "50"}
    r = rows["22"]
    assert (r.total_veiculos, r.total_registros, r.velocidade_media_kmh) == (2, 6, 13.33)
    assert (r.veiculos_parados, r.veiculos_lentos, r.veiculos_moderados, r.veiculos_rapidos) == (3, 1, 1, 1)
    assert (r.registros_ida, r.registros_volta) == (4, 2)
    r = rows["35"]
    assert (r.total_veiculos, r.total_registros, r.velocidade_media_kmh) == (1, 4, 41.5)
    assert (r.registros_ida, r.registros_volta) == (3, 1)
    r = rows["50"]
    assert (r.velocidade_media_kmh, r.veiculos_lentos, r.veiculos_rapidos, r.registros_ida) == (-1.0, 1, 1, 0)


def test_silver_a_is_order_free_and_idempotent(spark):
    bronze = boundary_bronze(spark)
    once = clean_chain_a(bronze)
    shuffled = clean_chain_a(bronze.orderBy(F.rand(7)).repartition(5))
    assert sorted(once.collect()) == sorted(shuffled.collect())
    gold_obs = line_metrics(once).agg(F.sum("total_observations")).first()[0]
    assert gold_obs == once.count()
