"""Group near-duplicate documents: those that share most of their word shingles.

Documents with the same set of shingles form a class and are represented by one
of them. The representatives' MinHash signatures are cut into bands (banded LSH),
each as long as lets pairs at the threshold agree in some whole band with the
target probability. All pairs that meet there are verified on their exact shingle sets, inside tasks, which report only each
document's number of links and the parts that hang together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.text import mixed, slices, word_shingles
from fleetlake.session import materialize

TREES = 10
DEEPEST = 8
BLOCK_MEMBERS = 512
_SEEDS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**63, TREES * DEEPEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_depth(similarity: float, recall: float) -> int:
    """The longest band at which pairs of ``similarity`` meet in one of the
    bands with probability ``recall``."""
    depth = DEEPEST
    while depth and 1 - (1 - similarity**depth) ** TREES < recall:
        depth -= 1
    if not depth:
        raise ValueError(f"{TREES} bands don't find pairs of similarity {similarity} with probability {recall}")
    return depth


def _signatures(docs: DataFrame, depth: int) -> DataFrame:
    """(doc_id, shape, size, prefixes): ``shape`` is equal for equal shingle sets."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            shingles, bounds = word_shingles(part["text"])
            row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            order = np.lexsort((shingles, row))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(shingles[order]) != 0) | (np.diff(row[order]) != 0)
            rows, distinct = row[order][new], mixed(shingles[order][new])
            filled, first = np.unique(rows, return_index=True)
            size = np.bincount(rows, minlength=part.num_rows)
            shape = np.zeros(part.num_rows, np.uint64)
            prefixes = np.zeros((part.num_rows, TREES), np.uint64)
            if len(filled):
                shape[filled] = mixed(np.add.reduceat(distinct, first) + size[filled].astype(np.uint64))
                for t in range(TREES):
                    for d in range(depth):
                        lowest = np.minimum.reduceat(distinct * _SEEDS[t * DEEPEST + d], first)
                        prefixes[filled, t] = mixed(prefixes[filled, t] + lowest)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, part.num_rows * TREES + 1, TREES, dtype=np.int32)),
                                             pa.array(prefixes.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(shape.view(np.int64)), pa.array(size, pa.int64()), lists],
                                             ["doc_id", "shape", "size", "prefixes"])

    return docs.mapInArrow(sign, "doc_id long, shape long, size long, prefixes array<long>")


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of equal keys in sorted record batches, each as one table."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        cuts = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns], axis=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[column] > 1
    column, owner = np.unique(column[common], return_inverse=True)[1], owner[common]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        total += has @ has.T
    return total


def _verified(group: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, links, root) for the members of one trie node that have links."""
    ids, first = np.unique(group["doc_id"].to_numpy(), return_index=True)
    if len(ids) < 2:
        return ids[:0], ids[:0], ids[:0]
    group = group.take(pa.array(first))
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
    size = np.array([len(s) for s in sets])
    shared = shared_counts(sets)
    linked = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-6
    np.fill_diagonal(linked, False)
    # A pair is counted only in the first trie, and the one pair of blocks, where it meets.
    prefixes = np.stack(group["prefixes"].to_pylist())
    for t in range(group["tree"][0].as_py()):
        linked &= prefixes[:, None, t] != prefixes[None, :, t]
    low, high, block = group["low"][0].as_py(), group["high"][0].as_py(), group["block"].to_numpy()
    if low != high:
        linked &= block[:, None] != block[None, :]
    root = ids.copy()
    while True:
        near = np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1)
        lower = np.minimum(root, near)
        if (lower == root).all():
            break
        root = lower
    found = linked.any(1)
    return ids[found], (linked @ group["copies"].to_numpy())[found], root[found]


def _links(docs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, links, root) of class representatives, some of them repeatedly."""
    met = classes.select("doc_id", F.posexplode("prefixes").alias("tree", "prefix"))
    nodes = met.groupBy("tree", "prefix").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
    # Tries mostly repeat each other's small groups: of equal groups the first does.
    nodes = nodes.where("members > 1").groupBy("members", "who").agg(F.min(F.struct("tree", "prefix")).alias("node")) \
        .select("node.*", "members")
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    places = met.join(nodes, ["tree", "prefix"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("tree", "prefix", blocks.alias("blocks"))).alias("places"))
    wanted = places.join(classes.select("doc_id", "prefixes", "copies"), "doc_id")

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            shingles, bounds = word_shingles(part["text"])
            sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["places"], part["prefixes"], part["copies"], pa.array(sets, pa.binary())],
                                             ["doc_id", "places", "prefixes", "copies", "shingles"])

    sets = docs.join(wanted, "doc_id").select("doc_id", "text", "places", "prefixes", "copies").mapInArrow(
        collect_sets, "doc_id long, places array<struct<tree:int,prefix:long,blocks:int>>, prefixes array<long>, copies long, shingles binary")
    # A node with many members is cut into blocks, and each two blocks are one group.
    placed = sets.select("*", F.explode("places").alias("place")).select(
        "doc_id", "prefixes", "copies", "shingles", "place.*").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn(
        "low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks")
    keys = ["tree", "prefix", "low", "high"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, keys):
            found = _verified(group, similarity)
            if len(found[0]):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["doc_id", "links", "root"])

    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(verify, "doc_id long, links long, root long")


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) from edges (a, b): the smallest node that hangs together with it.

    Each round takes the least component among neighbours and then that node's
    own component, so long chains shrink by halves.
    """
    edges = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    parts = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component"))
    parts, before = materialize(parts, "components"), None
    while True:
        around = edges.join(parts, edges.b == parts.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = parts.join(around, "node").select("node", F.least("component", "near").alias("component"))
        jump = nearer.select(F.col("node").alias("component"), F.col("component").alias("further"))
        parts = materialize(nearer.join(jump, "component").select("node", F.col("further").alias("component")), "components")
        # Components only ever fall, so an equal sum means that none did.
        total = parts.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return parts
        before = total


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of ``docs``.

    ``n_links`` counts the other documents whose shingle sets have a Jaccard
    ``similarity`` of at least this, copies included. ``class_id`` is the
    smallest doc_id among all documents that links connect. A document without
    words links to none, and so does a row without doc_id, whose class is null.
    A repeated row counts as a copy. Columns besides doc_id and text are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(_signatures(docs, prefix_depth(similarity, recall)), "signatures")
    worded = signed.where("size > 0 AND doc_id IS NOT NULL")
    classes = materialize(worded.groupBy("shape").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes")), "classes")
    links = materialize(_links(docs, classes, similarity), "links")
    parts = connected(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    told = classes.select("shape", "doc_id", "copies").join(linked, "doc_id", "left").join(
        parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "shape", F.coalesce("component", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    plain = F.col("size") == 0
    return signed.select("doc_id", F.when(~plain & F.col("doc_id").isNotNull(), F.col("shape")).alias("shape")).join(told, "shape", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each class the document with the smallest id.

    ``classes`` comes from ``near_duplicate_classes``. Rows without doc_id stay.
    """
    kept = classes.where("doc_id = class_id").select("doc_id").distinct()
    first = docs.join(kept, "doc_id", "left_semi").withColumn("copy", F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.lit(0)))).where("copy = 1").drop("copy")
    return first.unionByName(docs.where("doc_id IS NULL"))
