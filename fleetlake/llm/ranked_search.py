"""Rank all documents for each of many queries by the Best Position Algorithm.

A document's score is the sum of its impacts, one for every term of the query
that it holds. Each shard of documents gets an impact list per query term: the
documents with the term, highest impact first. A search reads the lists from
the top. Every document met is looked up in the query's other lists at once,
which gives its whole score and its places there. The places seen without a gap
from a list's top bound what any document not yet met could still score, and
once that lies below the k-th best score the rest of the lists is left unread.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.text import SubstringHashes, slices, utf8_bytes, word_spans
from fleetlake.session import materialize

BLOCK_BYTES = 16 << 20  # query texts answered in one pass over the documents
SHARD_POSTINGS = 4 << 20  # entries of the impact lists a task holds at once
FIRST_READ = 32
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms, and each row's bounds among them. Terms are
    runs of ASCII letters, digits and any non-ASCII characters; only A-Z are
    lower-cased."""
    data, bounds = utf8_bytes(column)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    data = _LOWER[data]
    starts, ends = word_spans(data, bounds)
    return SubstringHashes(data).of(starts, ends), np.searchsorted(starts, bounds)


def query_terms_in(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, occurrences) of the sorted ``terms`` in a column of texts,
    and every row's length in terms."""
    hashes, bounds = term_hashes(column)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == hashes)
    row = np.searchsorted(bounds, hit, "right") - 1
    pairs, count = np.unique(row * len(terms) + at[hit], return_counts=True)
    return pairs // len(terms), pairs % len(terms), count, np.diff(bounds)


class Query:
    """Distinct terms with their weights, and the best documents found so far."""

    def __init__(self, item: int, terms: np.ndarray, weights: np.ndarray, k: int):
        self.item, self.terms, self.weights, self.k = item, terms, weights, k
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[best], ids[best]

    @property
    def to_beat(self) -> int:
        """A document below this score is not among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1


class ImpactLists:
    """The lists of one shard: ``docs`` and ``impacts`` by term and falling
    impact, and for direct access the place of every (term, document)."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((rows, -impacts, terms))
        self.ids, self.docs, self.impacts = ids, rows[order], impacts[order]
        self.first = np.searchsorted(terms[order], np.arange(n_terms + 1))
        keys = terms[order] * len(ids) + self.docs
        self.places = np.argsort(keys)
        self.keys = keys[self.places]
        self._seen = np.full(len(order), -1, np.int32)
        self._met = np.full(len(ids), -1, np.int32)

    def search(self, query: Query, number: int) -> None:
        """Add this shard's best documents to ``query``; ``number`` is its own."""
        best, end = self.first[query.terms].copy(), self.first[query.terms + 1]
        read = FIRST_READ
        while True:
            left = best < end
            bound = int((self.impacts[best[left]] * query.weights[left]).sum())
            if bound < query.to_beat:  # strictly: an equal score may win by its id
                return
            docs = np.unique(np.concatenate([self.docs[a:min(a + read, b)] for a, b in zip(best[left], end[left])]))
            docs = docs[self._met[docs] != number]
            self._met[docs] = number
            keys = query.terms[:, None] * len(self.ids) + docs
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            held = self.keys[at] == keys
            places = self.places[at]
            self._seen[places[held]] = number
            scores = (np.where(held, self.impacts[places], 0) * query.weights[:, None]).sum(0)
            good = scores >= query.to_beat
            query.add(scores[good], self.ids[docs[good]])
            for i in np.flatnonzero(left):
                best[i] = self._first_unseen(best[i], end[i], number, read)
            read *= 2

    def _first_unseen(self, start: int, end: int, number: int, step: int) -> int:
        while start < end:
            gaps = self._seen[start:min(start + step, end)] != number
            if gaps.any():
                return start + int(gaps.argmax())
            start += len(gaps)
            step *= 2
        return end


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each item,
    equal scores by smaller doc_id; fewer if fewer score above 0.

    With N documents that hold a term, L terms in all of them, n terms in the
    document, df documents with the term and tf occurrences in the document, a
    term's weight is floor(1000 ln((2N+2) / (2df+1))), its impact
    10^9 tf div (1000 tf + 12 m) and m is 75 + 25 n N div L. A term repeated in
    the item counts as often.

    ``docs``: doc_id and text; ``items``: item_id and text. Other columns are
    ignored. Null and empty texts have no terms. Rows without an id count in N,
    L and df but are not returned; repeated documents are ranked each, repeated
    items are answered once. Terms are compared by 64-bit hashes.

    Items are answered in blocks of about ``BLOCK_BYTES`` of text, each done
    before the next is loaded, with two passes over the documents and no
    shuffle of their terms: a task sends only its ``k`` best for each item.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if blocks == 1:
        return _answer(docs, items, k)
    done = [materialize(_answer(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block), k), "ranked_search")
            for block in range(blocks)]
    answers = done[0]
    for more in done[1:]:
        answers = answers.unionAll(more)
    return answers


def _answer(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    rows = items.collect()
    hashes, bounds = term_hashes(pa.array([r["text"] for r in rows], pa.string()))
    terms = np.unique(hashes)
    schema = "item_id long, rank int, doc_id long, score long"
    if not len(terms):
        return docs.sparkSession.createDataFrame([], schema)
    terms_everywhere = sc.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n_docs, length = np.zeros(len(terms_everywhere.value), np.int64), 0, 0
        for part in slices(batches, "text"):
            _, term, _, lengths = query_terms_in(part["text"], terms_everywhere.value)
            found += np.bincount(term, minlength=len(found))
            n_docs, length = n_docs + np.count_nonzero(lengths), length + int(lengths.sum())
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *held], pa.int64()), pa.array([n_docs, length, *found[held]], pa.int64())],
                                         ["term", "n"])

    counts = {r["term"]: r["n"] for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n_docs, length = counts.get(-2, 0), counts.get(-1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(terms))], np.int64)
    queries = []
    for i, row in enumerate(rows):
        own = Counter(np.searchsorted(terms, hashes[bounds[i]:bounds[i + 1]]).tolist())
        known = np.array(sorted(t for t in own if weights[t] > 0 and counts.get(t)), np.int64)
        if len(known):
            queries.append((row["item_id"], known, weights[known] * np.array([own[t] for t in known.tolist()], np.int64)))
    queries_everywhere = sc.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_queries = [Query(*q, k) for q in queries_everywhere.value]
        for lists in shards(batches):
            for number, query in enumerate(open_queries):
                lists.search(query, number)
        for start in range(0, len(open_queries), 10_000):
            some = open_queries[start:start + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([q.item for q in some], [len(q.ids) for q in some]), pa.int64()),
                 pa.array(np.concatenate([q.ids for q in some])), pa.array(np.concatenate([q.scores for q in some]))],
                ["item_id", "doc_id", "score"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ImpactLists]:
        held, n_held, n_rows = [], 0, 0
        for part in slices(batches, "text"):
            row, term, tf, lengths = query_terms_in(part["text"], terms_everywhere.value)
            m = 75 + (25 * lengths * n_docs) // max(length, 1)
            held.append((part["doc_id"].to_numpy(zero_copy_only=False), row + n_rows, term, (1_000_000_000 * tf) // (1000 * tf + 12 * m[row])))
            n_held, n_rows = n_held + len(row), n_rows + part.num_rows
            if n_held >= SHARD_POSTINGS:
                yield ImpactLists(*map(np.concatenate, zip(*held)), len(terms_everywhere.value))
                held, n_held, n_rows = [], 0, 0
        if n_held:
            yield ImpactLists(*map(np.concatenate, zip(*held)), len(terms_everywhere.value))

    found = docs.where("doc_id IS NOT NULL").mapInArrow(search, "item_id long, doc_id long, score long")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
