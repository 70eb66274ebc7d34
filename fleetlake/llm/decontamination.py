"""Find benchmark items inside documents, however long.

A short item is a tiny part of a long document, so their MinHash signatures
hardly ever agree. Items are therefore partitioned by size, and for each size
class the document is cut into overlapping windows about twice as long, of
which one holds any occurrence whole. An item whose minimum equals a window's
under one of the hash functions is a candidate, verified by exact containment
of its five-word shingles in the document. Items of fewer words are looked up
among the document's runs of as many words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import SHINGLE_WORDS, slices, word_shingles

BLOCK_BYTES = 32 << 20
_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def hash_functions(containment: float, recall: float) -> int:
    """How many minima find an item with probability ``recall`` in the worst
    case: half the class size, with ``containment`` of it inside the window."""
    jaccard = containment / (4 + 1 - containment)
    return min(len(_MULTIPLIERS), math.ceil(math.log(1 - recall) / math.log(1 - jaccard)))


class ItemIndex:
    """The shingles and signatures of a bounded block of items, by size class."""

    def __init__(self, ids: list[int], texts: list[str], containment: float, recall: float):
        shingles, bounds = word_shingles(pa.array(texts, pa.string()))
        self.shingles = [np.unique(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]
        self.ids, self.containment = np.array(ids, np.int64), containment
        sizes = np.array([len(s) for s in self.shingles])
        classes = np.where(sizes > 0, np.ceil(np.log2(np.maximum(sizes, 1))).astype(int), -1)
        words = np.diff(word_shingles(pa.array(texts, pa.string()), 1)[1])
        short = (words > 0) & (words < SHINGLE_WORDS)
        classes[short] = -1
        self.short = {}
        for n in np.unique(words[short]):
            members = np.flatnonzero(short & (words == n))
            hashes = np.array([self.shingles[i][0] for i in members])
            order = np.argsort(hashes)
            self.short[int(n)] = hashes[order], members[order]
        self.signatures = {}
        for c in sorted(set(classes) - {-1}):
            members = np.flatnonzero(classes == c)
            for k in range(hash_functions(containment, recall)):
                minima = np.array([(self.shingles[i] * _MULTIPLIERS[k]).min() for i in members])
                order = np.argsort(minima, kind="stable")
                likely = np.zeros(1 << 16, bool)
                likely[minima >> np.uint64(48)] = True
                self.signatures[k, int(c)] = likely, minima[order], members[order]

    def found_in(self, shingles: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(row, item_id, containment) for each row of shingles that holds an item."""
        candidates = set()
        steps = {}
        for c in {c for _, c in self.signatures}:
            count = -(-np.diff(bounds) >> c)
            first = np.concatenate([[0], np.cumsum(count)])
            inner = np.arange(first[-1]) - np.repeat(first[:-1], count)
            owner = np.repeat(np.arange(len(count)), count)
            steps[c] = bounds[owner] + (inner << c), owner
        last_k = None
        for (k, c), (likely, minima, members) in sorted(self.signatures.items()):
            if k != last_k:
                hashed, last_k = shingles * _MULTIPLIERS[k], k
            starts, owner = steps[c]
            lowest = np.minimum.reduceat(hashed, starts)
            # A window is two neighbouring blocks of one document.
            joined = lowest.copy()
            same = owner[1:] == owner[:-1]
            joined[:-1][same] = np.minimum(lowest[:-1], lowest[1:])[same]
            at = np.flatnonzero(likely[joined >> np.uint64(48)])
            left, right = (np.searchsorted(minima, joined[at], side) for side in ("left", "right"))
            for i, a, b in zip(at[left < right], left[left < right], right[left < right]):
                candidates.update((int(owner[i]), int(m)) for m in members[a:b])
        row, own = -1, None
        for r, i in sorted(candidates):
            if r != row:
                row, own = r, np.unique(shingles[bounds[r]:bounds[r + 1]])
            items = self.shingles[i]
            at = np.minimum(np.searchsorted(own, items), len(own) - 1)
            share = float((own[at] == items).mean())
            if share >= self.containment:
                yield r, int(self.ids[i]), share


    def short_found_in(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """The same for items of fewer words than a shingle has."""
        for n, (hashes, members) in self.short.items():
            runs, bounds = word_shingles(texts, n)
            row = np.repeat(np.arange(len(texts)), np.diff(bounds))
            left, right = (np.searchsorted(hashes, runs, side) for side in ("left", "right"))
            at = np.flatnonzero(left < right)
            for r, m in sorted({(int(row[i]), int(m)) for i in at for m in members[left[i]:right[i]]}):
                yield r, int(self.ids[m]), 1.0


def contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8, recall: float = 0.999) -> DataFrame:
    """(doc_id, item_id, containment) for every document and benchmark item
    with at least ``containment`` of the item's distinct shingles in the document.

    Items are taken in blocks of about ``BLOCK_BYTES`` of text, one pass over
    the documents for each, so what a task holds has a bound whatever the size
    of the benchmark. An item of fewer than five words must occur whole, so "yes"
    is found wherever that word stands; leave such items out of ``items`` if they
    don't count. Null and empty
    texts match nothing; repeated rows and repeated items are each
    reported. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    schema = "doc_id long, item_id long, containment double"

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], containment, recall))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                shingles, bounds = word_shingles(part["text"])
                found = [*index.value.found_in(shingles, bounds), *index.value.short_found_in(part["text"])] if len(shingles) else []
                rows, ids, shares = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()), pa.array(shares, pa.float64())],
                    ["doc_id", "item_id", "containment"])

        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)

    return reduce(DataFrame.unionAll, map(search, range(blocks)))
