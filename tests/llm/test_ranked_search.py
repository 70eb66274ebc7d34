"""Ranked search against scoring every document. All texts are made up for the test."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fleetlake.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
DRAW = np.random.default_rng(8)


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    found = []
    for item, text in set(items):
        scores = []
        for i, bag in bags:
            m = 75 + (25 * bag.total() * n_docs) // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in terms(text) if t in bag)
            if score and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("postings,block", [(1 << 20, 1 << 20), (500, 400)])
def test_equals_scoring_all_documents(spark, monkeypatch, postings, block):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    vocabulary = np.array([f"w{i}" for i in range(90)] + ["É", "é", "日本", "Zoo", "zoo"])
    chance = 1 / np.arange(1, 96)
    prose = lambda n: " ".join(DRAW.choice(vocabulary, n, p=chance / chance.sum()))
    copy = prose(40)
    docs = [(i, prose(int(DRAW.integers(1, 80)))) for i in range(400)] + [(1000 - i, copy) for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, ".,;"), (None, copy), (2003, "w1 " * 9000), (3, "w80 w80-W80")]
    items = [(i, prose(12)) for i in range(30)] + [(40, copy), (40, copy), (41, None), (42, ""), (43, "unheard"), (44, "w80 w80 zoo"), (None, "w1")]
    got = ranked_search.best_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
                                       spark.createDataFrame(items, "item_id long, text string"), 7)
    want = brute_force(docs, [i for i in items if None not in i], 7)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 200


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0


def test_lists_are_not_read_to_their_end():
    n = 20_000
    rows, impacts = np.tile(np.arange(n), 3), np.tile(np.arange(n), 3)
    lists = ranked_search.ImpactLists(np.arange(n), rows, np.repeat([0, 1, 2], n), impacts, 3)
    query = ranked_search.Query(1, np.array([0, 2]), np.array([1, 2]), 5)
    lists.search(query, 0)
    assert query.ids.tolist() == list(range(n - 1, n - 6, -1)) and (lists._met == 0).sum() < 100
