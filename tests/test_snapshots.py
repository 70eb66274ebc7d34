"""Snapshot ingest and capture cadence against a plain-Python reading of the
same responses."""

import json
import math
import os
from collections import defaultdict
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F
from fleetlake.sources.snapshots import flatten_snapshots, records_apart, with_shape
from fleetlake.sources.tables import feed_snapshots

N = 10


def _shape(body):
    try:
        v = json.loads(body)
    except (ValueError, TypeError):
        return "invalid", 0, False, []
    if isinstance(v, list):
        shape, arr = "list", v
    elif isinstance(v, dict) and "veiculos" in v:
        shape, arr = "wrapped", v["veiculos"] if isinstance(v["veiculos"], list) else None
    elif isinstance(v, dict):
        shape, arr = "single", [v]
    else:
        return "invalid", 0, False, []
    records = len(arr) if arr is not None else 0
    voided = arr is not None and any(not isinstance(x, dict) for x in arr)
    return shape, records, voided, ([] if voided or arr is None else arr)


def _text(x):
    if x is None:
        return None
    return x if isinstance(x, str) else json.dumps(x)


def _num(x):
    if isinstance(x, bool) or x is None:
        return None
    try:
        return float(x)
    except ValueError:
        return None


def _canon(x):
    """JSON text with numbers as floats, so 28 and 28.0 compare equal."""
    def walk(v):
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, list):
            return [walk(e) for e in v]
        return {k: walk(e) for k, e in v.items()}
    return json.dumps(walk(x), sort_keys=True)


def _ping(r):
    vid = _text(r["codigo"]) if r.get("codigo") else _text(r.get("ordem"))
    fix = r.get("dataHora")
    return (vid, _text(r.get("linha")), _num(r.get("latitude")), _num(r.get("longitude")),
            _num(r.get("velocidade")), None if fix is None else int(fix),
            *[(_text(r[k]) if k in r else "") for k in ("placa", "sentido", "trajeto")],
            _canon(r))


@pytest.fixture(scope="module")
def snaps(sf_small):
    df = pd.read_parquet(os.path.join(sf_small, "feed_snapshots.parquet"))
    df["capture_timestamp"] = df["capture_timestamp"].dt.tz_convert("UTC").dt.tz_localize(None)
    df["received_at"] = df["received_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def _captures(snaps):
    caps = defaultdict(set)
    for row in snaps.itertuples():
        if _shape(row.body)[3]:
            caps[row.feed].add(row.capture_timestamp.to_pydatetime())
    return {f: sorted(c) for f, c in caps.items()}


def _norm_ping(t):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in t)


def test_numeric_ids_keep_their_json_text(spark):
    # Made-up records.
    bodies = ['[{"codigo": 90.0}, {"codigo": 7}, {"codigo": "8"}]', '{"veiculos": [{"codigo": 1.50, "x": {"y": [1]}}]}',
              '{"codigo": 0.0, "ordem": 3e2}', '{"codigo": 1, "codigo": 2.0}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "snapshot_id int, body string")
    got = flatten_snapshots(rows, ["snapshot_id"]).collect()
    assert sorted((r.snapshot_id, r.vehicle_id) for r in got) == [
        (0, "7"), (0, "8"), (0, "90.0"), (1, "1.5"), (2, "300.0"), (3, "2.0")]


def test_records_parsed_apart_equal_the_whole_body(spark, sf_small):
    shaped = with_shape(feed_snapshots(spark, sf_small)).where("shape IN ('list', 'wrapped') AND pings > 0")
    apart = F.coalesce(*records_apart(F.col("body")))
    as_text = lambda records: F.transform(records, lambda r: F.to_json(r))
    got = shaped.select((as_text(apart) == as_text(F.col("_records"))).alias("same")).groupBy("same").count().collect()
    assert [r.same for r in got] == [True] and got[0]["count"] > 0
