"""Catalog objects and stored gold tables."""

import os
from datetime import date

import pandas as pd
from pyspark.sql import functions as F

from fleetlake.operators.clean import clean_chain_a, enrich_chain_b
from fleetlake.plans import catalog, gold, layers
from fleetlake.schemas import GOLD_A_COLUMNS
from fleetlake.sources.tables import bronze, table_path


def _land(sf_dir, root, limit=None):
    """Write the landed file texts as files under ``root``, keeping their names."""
    texts = pd.read_parquet(os.path.join(sf_dir, "bronze_csv.parquet"))
    paths = []
    for fp, content in list(zip(texts.file_path, texts.content))[:limit]:
        p = root / fp
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(content, encoding="utf-8")
        paths.append(p)
    return paths


def _multiset(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_silver_views_equal_the_chains(spark, sf_small):
    catalog.register_parquet_table(spark, "bronze_test.gps_pings", table_path(sf_small, "gps_pings"))
    a, b = catalog.publish_silver_views(spark, "bronze_test.gps_pings",
                                        ("silver_test.cleaned", "silver_test.enriched"))
    direct_a = clean_chain_a(bronze(spark, sf_small))
    assert spark.table(a).columns == direct_a.columns
    assert _multiset(spark.table(a)) == _multiset(direct_a)
    direct_b = enrich_chain_b(bronze(spark, sf_small)).drop("processed_at")
    assert _multiset(spark.table(b).drop("processed_at")) == _multiset(direct_b)
    docs = {r.col_name: r.comment for r in catalog.table_docs(spark, a).collect()}
    assert docs["row_hash"].startswith("MD5")


def test_gold_store_is_partitioned_and_documented(spark, sf_small, tmp_path):
    path = str(tmp_path / "gold_a")
    stored = gold.line_metrics_gold(spark, sf_small, path)
    assert stored.columns == GOLD_A_COLUMNS
    assert stored.count() == layers.gold_a(spark, sf_small).count()
    days = {p.name for p in (tmp_path / "gold_a").iterdir() if p.name.startswith("date_partition=")}
    assert len(days) == stored.select("date_partition").distinct().count()
    docs = {r.col_name: r.comment for r in catalog.table_docs(spark, "gold.line_metrics").collect()}
    assert docs["date_partition"] and docs["pct_vehicles_fast"]
    b = gold.line_summary_gold(spark, sf_small, str(tmp_path / "gold_b"))
    assert b.count() == layers.gold_b(spark, sf_small).count()


def test_backfill_range_matches_full_gold(spark, sf_small, tmp_path):
    rng = gold.gold_for_date_range(spark, sf_small, "2025-10-10", "2025-10-16", str(tmp_path / "g"),
                                   processed_at="2025-11-05 00:00:00")
    full = layers.gold_a(spark, sf_small, "2025-11-05 00:00:00").where(
        F.col("date_partition").between(date(2025, 10, 10), date(2025, 10, 16)))
    assert _multiset(rng) == _multiset(full)
    assert rng.count() > 0
    empty = gold.gold_for_date_range(spark, sf_small, "2025-10-16", "2025-10-10", str(tmp_path / "h"))
    assert empty.count() == 0
