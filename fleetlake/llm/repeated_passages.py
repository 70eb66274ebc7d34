"""Remove passages that occur more than once anywhere in a corpus.

Two positions repeat each other if their next ``DEPTH`` bytes agree. Hashes of
whole windows tell that directly, so no suffixes are sorted.

1. Every window of ``DEPTH`` bytes goes to the bucket of the least 32-byte gram
   in it. Neighbouring windows mostly share that gram, so a bucket entry stands
   for a run of them, and equal windows always share a bucket.
2. Buckets are split by the identifier of all that a run's windows cover. Runs
   that agree there repeat whole; a bucket with a single run repeats nowhere,
   unless the run meets itself.
3. Only in the other buckets, as at a repeat's ends, are windows told apart one
   by one.

Identifiers are 64-bit hashes of the bytes they stand for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.near_duplicates import groups
from fleetlake.llm.text import SubstringHashes, slices, utf8_bytes
from fleetlake.session import materialize

DEPTH = 200
GRAM = 32
BUCKET_RUNS = 4096
SAMPLED = 0.01


def over_neighbours(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def _meets_itself(grams: np.ndarray, least: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a run's least gram may occur in it twice, as in text that repeats
    at short intervals; only then can a run's own windows be equal."""
    width = len(grams) - len(least) + 1
    around = over_neighbours(np.maximum, np.pad(least, width - 1), width)
    chosen = np.flatnonzero(grams == around)
    twice = np.flatnonzero(grams[chosen[1:]] == grams[chosen[:-1]])
    first, second = chosen[twice], chosen[twice + 1]
    return np.searchsorted(first, starts) < np.searchsorted(second, ends + width - 1)


def window_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, first window, windows, gram, cover, loops) of each run in each
    row's bytes; ``loops`` marks those whose own windows may be equal."""
    if len(data) < DEPTH:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2 + (np.empty(0, bool),)
    hashes = SubstringHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    least = over_neighbours(np.minimum, grams, DEPTH - GRAM + 1)
    inside = np.repeat(bounds[1:], np.diff(bounds))[:len(least)] - np.arange(len(least)) >= DEPTH
    same = (least[1:] == least[:-1]) & inside[1:] & inside[:-1]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], same]))
    ends = np.flatnonzero(inside & ~np.concatenate([same, [False]])) + 1
    row = np.searchsorted(bounds, starts, "right") - 1
    return row, starts - bounds[row], ends - starts, least[starts], hashes.of(starts, ends + DEPTH - 1), \
        _meets_itself(grams, least, starts, ends)


def _runs(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            row, start, count, gram, cover, loops = window_runs(*utf8_bytes(part["text"]))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(row)), pa.array(start, pa.int64()), pa.array(count.astype(np.int32)),
                 pa.array(gram.view(np.int64)), pa.array(cover.view(np.int64)), pa.array(loops)],
                ["doc_id", "start", "windows", "gram", "cover", "loops"])

    return docs.mapInArrow(find, "doc_id long, start long, windows int, gram long, cover long, loops boolean")


def _compared(docs: DataFrame) -> DataFrame:
    """The runs that share their bucket or meet themselves, with ``copies``, how
    often their whole cover occurs, ``first``, true for one of these copies, and
    ``mixed``, whether single windows may repeat beyond that.

    A gram that heads over one run in ten thousand, by a sample, has its bucket
    dealt out by cover; there every run counts as mixed.
    """
    sample = _runs(docs.sample(SAMPLED, seed=1)).groupBy("gram").count()
    seen = sample.agg(F.sum("count")).first()[0] or 0
    frequent = {r["gram"]: r["count"] for r in sample.where(F.col("count") > max(20, seen // 10_000)).collect()}
    gram, cover = F.col("gram"), F.col("cover")
    parts = F.lit(1)
    if frequent:
        known = F.create_map(*(F.lit(x) for g, n in frequent.items() for x in (g, 1 + int(n / SAMPLED) // BUCKET_RUNS)))
        parts = F.coalesce(known[gram], F.lit(0))
    hot = parts > 0 if frequent else F.lit(False)
    runs = _runs(docs).withColumn("parts", parts).withColumn("bucket", F.when(hot, F.xxhash64(gram, cover)).otherwise(gram)).repartition("bucket")
    bucket, same = Window.partitionBy("bucket"), Window.partitionBy("bucket", "cover")
    return runs.select(
        "*", F.count("*").over(same).alias("copies"), (F.row_number().over(same.orderBy("doc_id", "start")) == 1).alias("first"),
        (hot | (F.min("cover").over(bucket) != F.max("cover").over(bucket)) | F.bool_or("loops").over(bucket)).alias("mixed")) \
        .where("copies > 1 OR mixed").select("doc_id", "start", "windows", "gram", "copies", "first", "mixed", F.greatest("parts", F.lit(1)).alias("parts"))


def _single_windows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Repeated windows (doc_id, start, stop) in buckets that hold different runs.

    ``wanted``: (doc_id, start, windows, gram, asks, parts), one row per distinct
    run; ``asks`` marks those that aren't known to repeat. A bucket with very
    many runs is dealt to ``parts`` groups by its windows' identifiers.
    """
    places = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "gram", "asks", "parts")).alias("places"))
    schema = "gram long, part int, doc_id long, asks boolean, start long, starts binary, windows binary"

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            data, bounds = utf8_bytes(rows["text"])
            hashes, out = SubstringHashes(data), []
            for doc_id, places, base in zip(rows["doc_id"].to_pylist(), rows["places"].to_pylist(), bounds):
                for p in places:
                    at = np.arange(p["start"], p["start"] + p["windows"])
                    found = hashes.of(base + at, base + at + DEPTH)
                    part = (found >> np.uint64(40)) % np.uint64(p["parts"])
                    for k in np.unique(part) if p["parts"] > 1 else (0,):
                        mine = part == k if p["parts"] > 1 else slice(None)
                        # An undivided run's windows follow each other; where a run
                        # asks nothing, they are only there to be met.
                        apart = p["asks"] and p["parts"] > 1
                        out.append((p["gram"], int(k), doc_id, p["asks"], p["start"], at[mine].astype(np.int32).tobytes() if apart else b"",
                                    found[mine].tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.binary()))],
                    ["gram", "part", "doc_id", "asks", "start", "starts", "windows"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["gram", "part"]):
            windows = [np.frombuffer(w, np.uint64) for w in group["windows"].to_pylist()]
            _, home, count = np.unique(np.concatenate(windows), return_inverse=True, return_counts=True)
            repeated, ids, starts, stops = count[home] > 1, [], [], []
            end = np.cumsum([len(w) for w in windows])
            for i, (doc_id, asks, start, at) in enumerate(zip(*(group[c].to_pylist() for c in ("doc_id", "asks", "start", "starts")))):
                if asks:
                    spots = np.frombuffer(at, np.int32) if at else start + np.arange(len(windows[i]))
                    hit = spots[repeated[end[i] - len(windows[i]):end[i]]]
                    if len(hit):
                        cut = np.flatnonzero(np.diff(hit) > DEPTH)
                        starts += [hit[0], *hit[cut + 1]]
                        stops += [*(hit[cut] + DEPTH), hit[-1] + DEPTH]
                        ids += [doc_id] * (len(cut) + 1)
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, starts, stops)], ["doc_id", "start", "stop"])

    placed = docs.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(identify, schema)
    return placed.repartition("gram", "part").sortWithinPartitions("gram", "part").mapInArrow(
        compare, "doc_id long, start long, stop long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    Every byte goes that lies in a string of ``DEPTH`` bytes that also starts
    elsewhere, in another document or the same one; overlaps count, and all is
    judged on the texts as given, so no copy stays. ``kept`` has the remaining
    bytes, ``n_spans`` counts the maximal removed runs. Null texts count as empty, texts
    under ``DEPTH`` bytes stay whole. doc_id must be unique; rows without one
    are kept whole and repeat nothing. Columns besides doc_id and text are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id IS NOT NULL")
    met = materialize(_compared(known), "runs")
    wanted = met.where("first AND mixed").select("doc_id", "start", "windows", "gram", (F.col("copies") == 1).alias("asks"), "parts")
    whole = met.where("copies > 1").select("doc_id", "start", (F.col("start") + F.col("windows") + DEPTH - 1).alias("stop"))
    spans = whole.unionByName(_single_windows(known, wanted)).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, bounds = utf8_bytes(part["text"])
            removed, count, kept = [], [], []
            for spans, a, b in zip(part["spans"], bounds, bounds[1:]):
                step = np.zeros(b - a + 1, np.int32)
                if spans.is_valid:
                    inner = spans.values
                    np.add.at(step, inner.field("start").to_numpy(), 1)
                    np.add.at(step, inner.field("stop").to_numpy(), -1)
                gone = np.cumsum(step[:-1]) > 0
                removed.append(int(gone.sum()))
                count.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                kept.append(data[a:b][~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(count, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
