"""Shared beginnings of conversations, counted in double-array tries.

Conversations are sorted by their turns and cut into shards of neighbouring
ones, so a beginning shared by very many of them spreads over several shards.
Each shard numbers its distinct turns densely and packs its trie into two
arrays: the child of node s by turn c lies at BASE[s] + c, and CHECK there
names s. Nodes wholly inside a shard are final. Only nodes on the path of a
shard's first or last conversation can reach into a neighbour; those are few,
and their counts are merged over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import materialize, stored_copy

TURN_BYTES = 16  # of a turn's digest
ID_BLOCK_BITS = 16
_TRIES = 64  # places tried for a node's children in either part of the arrays

PATHS = "path binary, chars array<int>, block long, n long, first_id long, ids string"
NODES = ("key binary, parent_key binary, shared boolean, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, chars long, ends_sha256 string")
NO_ENDS = hashlib.sha256().hexdigest()


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, digest, chars) of every turn: positions from 1 in the
    order of ``turn`` (null first, ties by role and text), a digest of role and
    text, and the text's code points. Null role or text counts as empty; rows
    without a conv_id belong to no conversation and are left out."""
    turns = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return turns.select("conv_id", F.row_number().over(order).alias("position"),
                        F.substring(F.sha2(content, 256), 1, 2 * TURN_BYTES).alias("digest"), F.length("text").alias("chars"))


def distinct_paths(turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of turns (``path``, its digests end to end)
    and block of conversation ids, with the number of conversations, the
    smallest id and all ids as text. Equal conversations, however many, so
    become few rows before they meet in one place.

    ``turns`` has a row per turn, and for a conversation without turns one of
    null position.
    """
    ordered = F.array_sort(F.collect_list(F.when(F.col("position").isNotNull(), F.struct("position", "digest", "chars"))))
    whole = turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.chars").alias("chars"))
    return (whole.groupBy("path", "chars", F.shiftright("conv_id", ID_BLOCK_BITS).alias("block"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first_id"),
                 F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .select("path", "chars", "block", "n", "first_id", "ids"))


class Paths:
    """The distinct paths of one shard in order, read from rows sorted by path
    and block; a path's ids are hashed as they pass and never held together."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.paths, self.chars, self.n, self.first_id, self.ends = [], [], [], [], []
        hashed = None
        for batch in batches:
            for path, chars, _, n, first_id, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if hashed is None or path != self.paths[-1]:
                    if hashed is not None:
                        self.ends.append(hashed.hexdigest())
                    hashed = hashlib.sha256(ids.encode())
                    self.paths.append(path), self.chars.append(np.array(chars, np.int64))
                    self.n.append(n), self.first_id.append(first_id)
                else:
                    hashed.update(b"," + ids.encode())
                    self.n[-1] += n
                    self.first_id[-1] = min(first_id, self.first_id[-1])
        if hashed is not None:
            self.ends.append(hashed.hexdigest())


class DoubleArrayTrie:
    """A trie over dense turn ids. State 0 is the root; unused slots have CHECK -1."""

    def __init__(self, size: int):
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[0] = 0
        self._free = self._end = 1  # no free slot lies before the one, no used slot from the other on

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def add_children(self, state: int, turns: np.ndarray) -> None:
        """Pack the children of ``state``, given its distinct turns in order."""
        reach = turns - turns[0]
        span = int(reach[-1])
        self._grow(self._end + _TRIES + span + 1)
        while self.check[self._free] != -1:
            self._free += 1
        # First among the oldest gaps, then where the arrays thin out; behind their end there is always room.
        places = chain(range(self._free, self._free + _TRIES), range(max(self._end - span, self._free), self._end, span // _TRIES + 1), [self._end])
        start = next(at for at in places if (self.check[at + reach] == -1).all())
        self._end = max(self._end, start + span + 1)
        self.base[state] = start - turns[0]
        self.check[start + reach] = state

    def child(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of many states at once, -1 where there is none."""
        at = self.base[states] + turns
        inside = (at > 0) & (at < len(self.check))
        return np.where(inside & (self.check[np.where(inside, at, 0)] == states), at, -1)


def shard_nodes(found: Paths) -> dict[str, list | np.ndarray]:
    """The nodes of one shard's trie. For ``shared`` ones, on the path of the
    first or the last conversation, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` leave out what shared nodes below them add."""
    length = np.array([len(p) // TURN_BYTES for p in found.paths])
    start = np.concatenate([[0], np.cumsum(length)])
    digests = np.frombuffer(b"".join(found.paths), np.uint64).reshape(-1, TURN_BYTES // 8)
    _, seen_at, turn = np.unique(digests, axis=0, return_index=True, return_inverse=True)
    dense = np.empty(len(seen_at), np.int64)
    dense[np.argsort(seen_at)] = np.arange(len(seen_at))  # numbered as they first appear, so siblings lie close
    turn = dense[turn.ravel()]

    trie = DoubleArrayTrie(2 * len(turn) + 2)
    n, first_id, chars = np.array(found.n, np.int64), np.array(found.first_id, np.int64), np.concatenate([*found.chars, np.empty(0, np.int64)])
    here = np.zeros(len(length), np.int64)  # every path's state at the current depth
    levels, ends_at = [np.zeros(1, np.int64)], np.zeros(len(length), np.int64)
    for depth in range(int(length.max())):
        going = np.flatnonzero(length > depth)
        pairs = np.unique(np.stack([here[going], turn[start[going] + depth]]), axis=1)
        cuts = np.flatnonzero(np.diff(pairs[0])) + 1
        for state, turns in zip(pairs[0][np.concatenate([[0], cuts])], np.split(pairs[1], cuts)):
            trie.add_children(state, turns)
        levels.append(trie.child(*pairs))
        here[going] = trie.child(here[going], turn[start[going] + depth])

    size = len(trie.check)
    members, smallest, text = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64)
    example, edge = np.zeros(size, np.int64), np.zeros(size, bool)
    here[:] = 0
    for depth in range(len(levels)):
        going = np.flatnonzero(length >= depth)
        if depth:
            here[going] = trie.child(here[going], turn[start[going] + depth - 1])
            text[here[going]] = chars[start[going] + depth - 1]
        np.add.at(members, here[going], n[going])
        np.minimum.at(smallest, here[going], first_id[going])
        example[here[going]] = going
        edge[here[[i for i in (0, len(length) - 1) if length[i] >= depth]]] = True
        ends_at[going] = here[going]

    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    for states in reversed(levels):
        inner = states[~edge[states]]
        leaves[inner] += children[inner] == 0
        saved[inner] += (members[inner] - 1) * text[inner]
        if states[0] != 0:
            parents = trie.check[inner]
            np.add.at(children, parents, 1), np.add.at(leaves, parents, leaves[inner]), np.add.at(saved, parents, saved[inner])

    states = np.concatenate(levels)
    depth = np.repeat(np.arange(len(levels)), [len(s) for s in levels])
    ends = dict(zip(ends_at.tolist(), found.ends))
    parents = trie.check[states]
    keyed = edge[states] | edge[parents]  # those that must be found by nodes of other shards, or find them
    keys = [_key(found.paths[i], d) if k else None for i, d, k in zip(example[states], depth, edge[states])]
    parent_keys = [_key(found.paths[i], d - 1) if k and d else None for i, d, k in zip(example[states], depth, keyed & edge[parents])]
    return {"key": keys, "parent_key": parent_keys, "shared": edge[states], "conv_id": smallest[states], "depth": depth,
            "parent_conv_id": smallest[parents], "n_convs": members[states], "n_children": children[states], "n_leaves": leaves[states],
            "saved_tokens": saved[states], "chars": text[states], "ends_sha256": [ends.get(s, NO_ENDS) for s in states.tolist()]}


def _key(path: bytes, depth: int) -> bytes:
    return hashlib.sha256(path[:depth * TURN_BYTES]).digest()[:TURN_BYTES]


def merge_shared(nodes: DataFrame) -> DataFrame:
    """Whole counts of the nodes that several shards may hold, in one task: they
    number at most twice the shards times the turns of the longest conversation."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[bytes, dict] = {}
        for batch in batches:
            for row in batch.to_pylist():
                node = merged.setdefault(row["key"], row)
                if node is not row:
                    for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                        node[name] += row[name]
                    node["conv_id"] = min(node["conv_id"], row["conv_id"])
                    if row["ends_sha256"] != NO_ENDS:
                        node["ends_sha256"] = row["ends_sha256"]
        for node in sorted(merged.values(), key=lambda node: -node["depth"]):
            node["n_leaves"] += node["n_children"] == 0
            node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
            parent = merged.get(node["parent_key"])
            node["parent_conv_id"] = parent and parent["conv_id"]
            if parent:
                parent["n_children"] += 1
                parent["n_leaves"] += node["n_leaves"]
                parent["saved_tokens"] += node["saved_tokens"]
        if merged:
            yield pa.RecordBatch.from_pylist(list(merged.values()), batch.schema)

    return nodes.coalesce(1).mapInArrow(merge, NODES)


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns``: conv_id, position, digest and chars, as ``numbered_turns`` gives
    them; a conversation without turns has one row of null position. Returns
    conv_id (the smallest that begins so), depth (turns), parent_conv_id (null
    at the root), n_convs (conversations that begin so), n_children, n_leaves
    (nodes without children here or below), saved_tokens (code points spared
    here and below if every shared turn is kept once) and ends_sha256 (of the
    ids of those that end here, ascending, parted by commas). Equal
    conversations share all nodes; an empty table has none.

    A task holds the distinct conversations of one shard, 16 bytes a turn.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Paths(batches)
        if found.paths:
            nodes = pa.table(shard_nodes(found), schema)
            yield from nodes.to_batches(max_chunksize=10_000)

    kinds = {"binary": pa.binary(), "boolean": pa.bool_(), "long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in NODES.split(", "))])
    shards = distinct_paths(turns).repartitionByRange("path").sortWithinPartitions("path", "block")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    with stored_copy(shards.mapInArrow(build, NODES), "prefix_trie") as nodes, stored_copy(merge_shared(nodes.where("shared")), "shared_nodes") as merged:
        inner = nodes.where("NOT shared AND parent_key IS NULL").select(columns)
        top = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
        below = nodes.where("NOT shared AND parent_key IS NOT NULL").join(top, "parent_key").withColumn("parent_conv_id", F.col("parent"))
        return materialize(inner.unionAll(below.select(columns)).unionAll(merged.select(columns)), "prefix_nodes")


def with_shared_heads(turns: DataFrame, group: int, longest: int) -> DataFrame:
    """Give every conversation c the beginning of the first one of its group.

    With h = crc32(c as text) modulo ``longest`` + 1, the first h turns become
    those of conversation c - c % ``group``: all if it has fewer, none if it is
    absent. Turns after the first h stay. Returns rows for ``prefix_nodes``.
    """
    h = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)
    convs = turns.where("position = 1").select("conv_id", h.alias("h"), (F.col("conv_id") - F.col("conv_id") % group).alias("head_id"))
    heads = turns.where(F.col("position") <= longest).withColumnRenamed("conv_id", "head_id")
    columns = ["conv_id", "position", "digest", "chars"]
    shared = convs.join(heads, "head_id").where("position <= h").select(columns)
    # A row without a position for every conversation, since some lose all their turns.
    marks = convs.select("conv_id", *[F.lit(None).cast(turns.schema[name].dataType).alias(name) for name in columns[1:]])
    return turns.where(F.col("position") > h).select(columns).unionAll(shared).unionAll(marks)
