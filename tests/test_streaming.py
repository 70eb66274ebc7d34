"""Streams equal their batch versions across micro-batch splits, a stop and
restart, and a replayed micro-batch."""

import contextlib
import io
import math
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetlake.plans import checks, layers
from fleetlake.schemas import BRONZE_TABLE_DDL, FEED_SNAPSHOTS_DDL
from fleetlake.sources.snapshots import flatten_snapshots
from fleetlake.sources.tables import read_table
from fleetlake.streaming import gold as sgold
from fleetlake.streaming import jobs
from fleetlake.streaming.batches import CaptureBatches, start_batch_captures
from fleetlake.streaming.common import previous_state, write_state

AS_OF = datetime(2025, 11, 5, tzinfo=timezone.utc)


def _land(spark, sf_dir, table, order, n, landing, parts):
    """Write ``table`` as ``n`` ordered files; copy only the files in ``parts``
    into ``landing``, stamping modification times in order."""
    staging = landing + "_all"
    if not os.path.exists(staging):
        df = read_table(spark, sf_dir, table)
        df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.startswith("part-"))
    os.makedirs(landing, exist_ok=True)
    for i in parts:
        src, dst = os.path.join(staging, files[i]), os.path.join(landing, files[i])
        with open(src, "rb") as a, open(dst, "wb") as b:
            b.write(a.read())
        os.utime(dst, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


def _same(a, b, drop=()):
    a, b = a.drop(*drop), b.drop(*drop)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


MEANS = {"avg_speed_kmh": 0.01, "stddev_speed_kmh": 0.01, "avg_latitude": 1e-6, "avg_longitude": 1e-6,
         "velocidade_media_kmh": 0.01, "latitude_media": 1e-6, "longitude_media": 1e-6}


def _assert_same_gold(got, want, key, stamp):
    """Equal in every column but the run's time. Means may differ by one unit in
    their last place: a sum of doubles depends on the order of the rows."""
    got, want = ({tuple(r[c] for c in key): r.asDict() for r in df.drop(stamp).collect()} for df in (got, want))
    assert got.keys() == want.keys()
    for k, row in want.items():
        for c, value in row.items():
            if isinstance(value, float) and math.isnan(value):
                assert math.isnan(got[k][c]), (k, c)
            elif c in MEANS and value is not None:
                assert abs(got[k][c] - value) <= 1.01 * MEANS[c], (k, c)
            else:
                assert got[k][c] == value, (k, c)


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _land_responses(spark, parts, landing):
    """One file per part, stamped in order."""
    seen = set()
    for i, part in enumerate(parts):
        spark.createDataFrame(part, FEED_SNAPSHOTS_DDL).coalesce(1).write.mode("append").parquet(landing)
        for f in os.listdir(landing):
            if f.startswith("part-") and f not in seen:
                os.utime(os.path.join(landing, f), (1_700_000_000 + 60 * i,) * 2)
                seen.add(f)


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path)


def test_snapshot_ingest_survives_restart(spark, sf_small, root):
    landing = f"{root}/landing"
    _land(spark, sf_small, "feed_snapshots", ["received_at", "snapshot_id"], 5, landing, [0, 1])
    jobs.stream_ingest_feed_snapshots(spark, landing, f"{root}/job")
    _land(spark, sf_small, "feed_snapshots", ["received_at", "snapshot_id"], 5, landing, [2, 3, 4])
    out = jobs.stream_ingest_feed_snapshots(spark, landing, f"{root}/job")
    assert _same(out, flatten_snapshots(read_table(spark, sf_small, "feed_snapshots")))


def test_row_streams(spark, sf_small, root):
    landing = f"{root}/landing"
    _land(spark, sf_small, "gps_pings", ["capture_timestamp"], 4, landing, [0, 2])
    jobs.stream_enrich_chain_b(spark, landing, f"{root}/silver_b")
    jobs.stream_ten_minute_windows(spark, landing, f"{root}/windows")
    _land(spark, sf_small, "gps_pings", ["capture_timestamp"], 4, landing, [1, 3])  # late files
    silver_b = jobs.stream_enrich_chain_b(spark, landing, f"{root}/silver_b")
    wins = jobs.stream_ten_minute_windows(spark, landing, f"{root}/windows")
    assert _same(silver_b, layers.silver_b(spark, sf_small), drop=["processed_at"])
    from fleetlake.plans import reports
    assert _same(wins, reports.ten_minute_windows(spark, sf_small))


def test_gold_refresh_and_row_checks_streams(spark, sf_small, root):
    landing = f"{root}/landing"
    _land(spark, sf_small, "gps_pings", ["capture_timestamp"], 3, landing, [2])
    jobs.stream_refresh_gold(spark, landing, f"{root}/gold", AS_OF)
    jobs.stream_row_checks(spark, landing, f"{root}/checks", AS_OF)
    _land(spark, sf_small, "gps_pings", ["capture_timestamp"], 3, landing, [0, 1])  # older dates late
    _drop_last_commit(f"{root}/gold/checkpoint")
    gold_a = jobs.stream_refresh_gold(spark, landing, f"{root}/gold", AS_OF)
    counts = jobs.stream_row_checks(spark, landing, f"{root}/checks", AS_OF)
    _assert_same_gold(gold_a, layers.gold_a(spark, sf_small), ["date_partition", "line", "period_of_day"], "processed_at")
    _assert_same_gold(sgold.stored_line_summary(spark, f"{root}/gold"), layers.gold_b(spark, sf_small), ["linha"], "processado_em")
    suite = {r.check_name: r.failures for r in checks.quality_check_suite(spark, sf_small, AS_OF).collect()
             if r.table_name == "silver"}
    got_counts = {r.check_name: r.failures for r in counts.collect()}
    assert got_counts == {k: suite[k] for k in got_counts}
    assert len(got_counts) == 15 and not ({"unique_row_hash", "recent_data"} & set(got_counts))


def test_row_checks_clean_stored_hours_in_small_parts(spark, tmp_path):
    # Pings made up for the test, each stored in a file of its own; Spark counts a file as 4 MB at least.
    n = 200
    rows = [(AS_OF - timedelta(hours=i % 20, seconds=i), "000001", "10", -22.9, -43.2, 1.0, 1, "", "", "", "{}", "a.csv") for i in range(n)]
    spark.createDataFrame(rows, BRONZE_TABLE_DDL).coalesce(1).write.parquet(f"{tmp_path}/landed")
    pings = spark.readStream.schema(BRONZE_TABLE_DDL).parquet(f"{tmp_path}/landed")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    try:
        query = sgold.start_row_checks(pings, f"{tmp_path}/checks", f"{tmp_path}/checkpoint", AS_OF)
        query.awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    seen = spark.sparkContext.statusTracker()
    stages = {s for j in seen.getJobIdsForGroup(str(query.runId)) for s in seen.getJobInfo(j).stageIds}
    assert max(info.numTasks for s in stages if (info := seen.getStageInfo(s))) >= n / 4
    assert dict(sgold.row_check_counts(spark, f"{tmp_path}/checks", AS_OF).collect())["temporal_consistency"] == n


def test_windows_merge_over_any_split(spark, tmp_path):
    # Made-up pings: more vehicles than one bitmap holds, some without an id, a window filled by late rows.
    from fleetlake.streaming.windows import current_windows, start_ten_minute_windows
    pings = spark.range(90_000).select(
        F.timestamp_seconds(1_760_000_000 + F.col("id") % 7 * 400).alias("capture_timestamp"),
        F.when(F.col("id") % 50 > 0, (F.col("id") * 7 % 40_000).cast("string")).alias("vehicle_id"), (F.col("id") % 3).alias("part"))
    landing = f"{tmp_path}/landing"
    for run in ((0,), (1, 2)):
        for part in run:
            pings.where(F.col("part") == part).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(pings.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start_ten_minute_windows(stream, f"{tmp_path}/windows", f"{tmp_path}/checkpoint").awaitTermination()
        _drop_last_commit(f"{tmp_path}/checkpoint")
    start_ten_minute_windows(stream, f"{tmp_path}/windows", f"{tmp_path}/checkpoint").awaitTermination()
    want = pings.groupBy(F.window("capture_timestamp", "10 minutes").start.alias("window_start")).agg(
        F.count_distinct("capture_timestamp").alias("captures"), F.count("*").alias("pings"), F.count_distinct("vehicle_id").alias("vehicles"))
    assert _same(current_windows(spark, f"{tmp_path}/windows").drop("window_end"), want)
    days = [d for d in os.listdir(f"{tmp_path}/windows/days") if d.startswith("window_day")]
    assert all(len(os.listdir(f"{tmp_path}/windows/days/{d}")) <= 2 for d in days)


def test_windows_use_no_python(spark):
    from fleetlake.streaming.windows import merge_windows, window_bitmaps
    pings = spark.range(9).select(F.timestamp_seconds("id").alias("capture_timestamp"), F.col("id").cast("string").alias("vehicle_id"))
    numbers = pings.select("vehicle_id", F.col("vehicle_id").cast("long").alias("number"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        merge_windows(window_bitmaps(pings, numbers)).explain("formatted")
    assert "Python" not in buf.getvalue() and "Arrow" not in buf.getvalue()


def test_gold_b_state_merges_like_batch(spark):
    # Made-up bronze rows: line 7 has no speeds at all, line 8 spans two parts.
    from fleetlake.operators.clean import enrich_chain_b
    from fleetlake.operators.metrics import line_summary
    from fleetlake.schemas import BRONZE_TABLE_DDL
    from tests.fixtures import boundary_rows
    extra = [r[:1] + ("v9", "7") + r[3:5] + (None,) + r[6:] for r in boundary_rows()[:3]]
    rows = boundary_rows() + extra
    part1 = spark.createDataFrame(rows[:9], BRONZE_TABLE_DDL)
    part2 = spark.createDataFrame(rows[9:], BRONZE_TABLE_DDL)
    stamp = F.current_timestamp()
    b1, b2 = enrich_chain_b(part1, stamp), enrich_chain_b(part2, stamp)
    pairs = lambda s: s.where(F.col("vehicle_id").isNotNull()).select(F.col("line").alias("linha"), "vehicle_id")
    merged = sgold.merge_partials(sgold.line_partials(b1), sgold.line_partials(b2))
    streamed = sgold.summary_from_state(merged, pairs(b1).unionByName(pairs(b2)).distinct(), stamp)
    batch = line_summary(enrich_chain_b(part1.unionByName(part2), stamp))
    assert _same(streamed, batch, drop=["processado_em"])
    assert streamed.where("linha = '7'").first().velocidade_media_kmh is None


def test_state_slots_survive_skipped_and_replayed_epochs(spark, tmp_path):
    path = str(tmp_path / "state")
    df = lambda v: spark.createDataFrame([(v,)], "v long")
    prev, slot = previous_state(spark, path, 0)
    assert prev is None and slot == 0
    write_state(df(10), path, 0, slot)
    prev, slot = previous_state(spark, path, 1)
    assert prev.first().v == 10 and slot == 1
    write_state(df(11), path, 1, slot)
    # Epoch 2 wrote nothing; epoch 3 must build on epoch 1 and keep it intact.
    prev, slot = previous_state(spark, path, 3)
    assert prev.first().v == 11 and slot == 0
    write_state(df(13), path, 3, slot)
    # Replaying epoch 3 reads epoch 1's state again, not its own output.
    prev, slot = previous_state(spark, path, 3)
    assert prev.first().v == 11 and slot == 0
    # An empty state written by epoch 4 is the current state for epoch 5.
    prev, slot = previous_state(spark, path, 4)
    write_state(df(0).limit(0), path, 4, slot)
    prev, slot = previous_state(spark, path, 5)
    assert prev is not None and prev.count() == 0


def _gaps(ts, thr=300):
    ts = sorted(ts)
    return {(a, b) for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > thr}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_gap_update_matches_brute_force(spark, seed):
    import random
    from fleetlake.streaming.captures import CURRENT_GAPS_DDL, POSITIONS_DDL, gap_update
    rnd = random.Random(seed)
    t0 = datetime(2025, 10, 27, 22, 0)
    # Made-up capture minutes over two days, with outages, in three feeds; the
    # third feed has no history yet.
    points, positions, gaps, want_added, want_removed = [], [], [], set(), set()
    for feed in ("f1", "f2", "f3"):
        minutes = sorted(rnd.sample(range(0, 3000), 120))
        fresh = set(minutes) if feed == "f3" else set(rnd.sample(minutes, 15))
        ts = {m: t0 + timedelta(minutes=m, seconds=rnd.randint(0, 59)) for m in minutes}
        old = sorted(ts[m] for m in minutes if m not in fresh)
        points += [(feed, ts[m]) for m in fresh]
        if old:
            positions.append((feed, 0, old[0], old[-1]))
            gaps += [(feed, a, b, int((b - a).total_seconds())) for a, b in _gaps(old)]
        before_g, now_g = _gaps(old), _gaps(list(ts.values()))
        want_added |= {(feed, a, b) for a, b in now_g - before_g}
        want_removed |= {(feed, a, b) for a, b in before_g - now_g}
    added, removed = gap_update(
        spark.createDataFrame(points, "feed string, capture_timestamp timestamp"),
        spark.createDataFrame(positions, POSITIONS_DDL), spark.createDataFrame(gaps, CURRENT_GAPS_DDL))
    assert {(r.feed, r.gap_start, r.gap_end) for r in added.collect()} == want_added
    assert {(r.feed, r.gap_start, r.gap_end) for r in removed.collect()} == want_removed


class _CountedState:
    """A value or map state in memory that counts its updates."""

    def __init__(self):
        self.held, self.updates = {}, 0

    def exists(self):
        return None in self.held

    def containsKey(self, key):
        return key in self.held

    def get(self):
        return self.held[None]

    def getValue(self, key):
        return self.held[key]

    def update(self, value):
        self.updateValue(None, value)

    def updateValue(self, key, value):
        self.held[key], self.updates = value, self.updates + 1


def test_batches_are_numbered_without_response_texts_and_stored_once():
    numbering = CaptureBatches(10)
    known, batches, last = numbering._known, numbering._batches, numbering._last = [_CountedState() for _ in range(3)]
    keys = [Row(feed="f", capture=i, arrival=i, snapshot_id=i, digest=str(i)) for i in range(40)]
    first = list(numbering.handleInputRows(("f",), iter(keys[:25]), None))
    assert (known.updates, batches.updates, last.updates, last.get()) == (25, 3, 1, (25, 5, 20))
    second = list(numbering.handleInputRows(("f",), iter(keys[20:]), None))
    assert (known.updates, batches.updates, last.updates, last.get()) == (40, 5, 2, (40, 10, 30))
    assert [r.seq for r in first + second if r.seq] == list(range(1, 41))
    assert [r.members for r in first + second if r.members] == [list(range(i, i + 10)) for i in range(0, 40, 10)]


def test_a_response_that_comes_twice_at_once_is_stored_once(spark, tmp_path):
    # Made-up responses; the first comes twice in one micro-batch.
    t0 = datetime(2025, 10, 27, 12)
    rows = [(i, "f", t0 + timedelta(minutes=m), t0 + timedelta(minutes=i), '[{"codigo": "%s"}]' % m) for i, m in enumerate([0, 0, 1])]
    landing = str(tmp_path / "landing")
    _land_responses(spark, [rows], landing)
    jobs.stream_batch_captures(spark, landing, f"{tmp_path}/job", n=2)
    got = spark.read.option("header", True).csv(f"{tmp_path}/job/landing")
    assert sorted(r.vehicle_id for r in got.collect()) == ["0", "1"]
