"""Reading landed files directly: responses and the landing listing."""

import os

from pyspark.sql import functions as F
from fleetlake.sources.snapshots import flatten_snapshots, read_landed_responses


def test_read_landed_responses(spark, tmp_path):
    # Made-up responses of one feed, one file per capture.
    feed = tmp_path / "landing" / "feed-x"
    feed.mkdir(parents=True)
    (feed / "resp_20251027_080000.json").write_text('[{"codigo": "a", "linha": "10"}, {"codigo": "b"}]')
    (feed / "resp_20251027_080100.json").write_text('{"veiculos": [{"ordem": "c"}]}')
    (feed / "resp_20251027_080200.json").write_text("<html>gateway timeout</html>")
    snaps = read_landed_responses(spark, str(tmp_path / "landing" / "*" / "*.json"))
    rows = sorted(snaps.select("feed", "capture_timestamp").collect())
    assert [r.feed for r in rows] == ["feed-x"] * 3
    assert [r.capture_timestamp.minute for r in rows] == [0, 1, 2]
    pings = flatten_snapshots(snaps, keep=["feed", "capture_timestamp"]).collect()
    assert sorted(p.vehicle_id for p in pings) == ["a", "b", "c"]


def test_response_files_stream_into_bronze(spark, tmp_path):
    # Made-up responses of one feed, landed one file per capture.
    from fleetlake.schemas import PINGS_DDL
    from fleetlake.streaming.common import response_file_stream, run_until_idle
    from fleetlake.streaming.ingest import start_snapshot_ingest
    feed = tmp_path / "landing" / "feed-y"
    feed.mkdir(parents=True)
    bodies = ['[{"codigo": "a"}, {"codigo": "b", "velocidade": "12.5"}]', '{"veiculos": null}',
              '{"veiculos": [{"ordem": "c", "placa": null}]}', "truncated [{", '[{"codigo": 0, "ordem": "d"}]']
    for i, body in enumerate(bodies):
        (feed / f"resp_20251027_08{i:02d}00.json").write_text(body)
    stream = response_file_stream(spark, str(tmp_path / "landing" / "*"), max_files_per_trigger=2)
    q = start_snapshot_ingest(stream.withColumn("snapshot_id", F.lit(None).cast("bigint")),
                              str(tmp_path / "bronze"), str(tmp_path / "ckpt"))
    run_until_idle(q)
    got = sorted((r.vehicle_id, r.speed, r.placa) for r in
                 spark.read.schema(PINGS_DDL).parquet(str(tmp_path / "bronze")).collect())
    assert got == [("a", None, ""), ("b", 12.5, ""), ("c", None, None), ("d", None, "")]
    batch = flatten_snapshots(read_landed_responses(spark, str(tmp_path / "landing" / "*" / "*.json")),
                              keep=["feed", "capture_timestamp"])
    assert batch.count() == 4
