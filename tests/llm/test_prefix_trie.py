"""Shared beginnings of conversations against plain counting of every prefix. All turns are made up for the test."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest

from fleetlake.llm import prefix_trie

DRAW = np.random.default_rng(3)


def rebuilt(rows, group, longest):
    own = defaultdict(list)
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own[conv].append((role or "", text or ""))
    out = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % (longest + 1)
        out[c] = tuple(own.get(c - c % group, [])[:h] + turns[h:])
    return out


def brute_force(convs):
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])

    def below(node):
        found = [node]
        for one in found:
            found.extend(children[one])
        return found

    for node in list(members):
        subtree, ends = below(node), sorted(c for c in members[node] if convs[c] == node)
        yield (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
               sum(not children[v] for v in subtree), sum((len(members[v]) - 1) * len(v[-1][1]) for v in subtree if v),
               hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())


@pytest.fixture
def many_shards(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_BLOCK_BITS", 3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_equals_counting_every_prefix(spark, many_shards):
    rows = []
    for c in range(260):
        words = DRAW.integers(0, 3, DRAW.integers(1, 9))
        rows += [(c if c != 100 else 900, t, "user" if t % 2 else None, "é" * int(w) if w else None, "x") for t, w in enumerate(words)]
    rows += [(1000 + c, t, "user", "same old turn", "x") for c in range(150) for t in range(4)]  # copies
    rows += [(5000, t, "user", str(t), "x") for t in range(300)]  # one long conversation
    rows += [(5001, None, "a", "b", "x"), (5001, 1, "a", "b", "x"), (5001, 1, "a", "b", "x"), (None, 1, "a", "b", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string")
    turns = prefix_trie.numbered_turns(df)
    got = prefix_trie.prefix_nodes(prefix_trie.with_shared_heads(turns, 100, 5))
    convs = rebuilt([r[:4] for r in rows], 100, 5)
    assert () in convs.values()
    order = lambda r: (r[1], r[0])
    assert sorted(map(tuple, got.collect()), key=order) == sorted(brute_force(convs), key=order)
    assert prefix_trie.prefix_nodes(prefix_trie.with_shared_heads(turns.limit(0), 100, 5)).count() == 0


def test_children_are_packed_without_overlap():
    trie, want = prefix_trie.DoubleArrayTrie(2), {}
    states = [0]
    for state in states:
        turns = np.unique(DRAW.integers(0, 500, DRAW.integers(1, 9)))
        trie.add_children(state, turns)
        for turn in turns.tolist():
            want[state, turn] = int(trie.child(np.array([state]), np.array([turn]))[0])
        if len(states) < 3000:
            states += [want[state, turn] for turn in turns.tolist()]
    assert len(set(want.values())) == len(want) and -1 not in want.values()
    parents, turns = map(np.array, zip(*want))
    assert trie.child(parents, turns).tolist() == list(want.values())
    missing = [(s, t) for s in states[:50] for t in range(500) if (s, t) not in want]
    assert (trie.child(*map(np.array, zip(*missing))) == -1).all()
    assert len(trie.check) < 20 * len(want)
