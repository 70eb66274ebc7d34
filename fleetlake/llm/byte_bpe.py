"""Byte-level BPE encoding and decoding by DuckDB queries inside each partition.

A task collects the distinct pieces of its texts. A recursive query then starts
from one row per byte and joins neighbouring rows with the merge table; each
round contracts every piece's pairs of least rank, from the left, until no pair
merges. Decoding joins ids with the vocabulary and puts the bytes together by
ordered aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from fleetlake.llm.vocabulary import SPLIT_PATTERN, read_ranks

PIECES_BYTES = 1 << 18
DECODED_TOKENS = 1 << 20

# ``spot`` orders all rows; ``next`` is the spot of a piece's next row. Only
# where a row merges with an equal neighbour can merges overlap ("aaa"): there
# every second row of a run counts, from the left.
ENCODE_SQL = """
WITH RECURSIVE step AS (
  SELECT piece, spot, next, token, 0 AS round FROM piece_bytes
  UNION ALL
  (WITH pairs AS (
    SELECT a.piece, a.spot, a.next, a.token, b.spot AS other, b.next AS after, merged, a.round,
           a.token = b.token AS same
    FROM step a LEFT JOIN step b ON a.next = b.spot
    LEFT JOIN merges ON a.token = first_token AND b.token = second_token),
  best AS (SELECT piece, min(merged) AS merged FROM pairs WHERE merged IS NOT NULL GROUP BY piece),
  found AS (SELECT spot, other, after, merged, same FROM pairs JOIN best USING (piece, merged)),
  chosen AS (
    SELECT spot, other, after, merged FROM found WHERE NOT same
    UNION ALL
    SELECT spot, other, after, merged FROM (
      SELECT *, row_number() OVER (PARTITION BY merged, run ORDER BY spot) AS nth FROM (
        SELECT *, spot - (other - spot) * row_number() OVER (PARTITION BY merged, other - spot ORDER BY spot) AS run
        FROM found WHERE same))
    WHERE nth % 2 = 1)
  SELECT p.piece, p.spot, CASE WHEN c.spot IS NULL THEN p.next ELSE c.after END, coalesce(c.merged, p.token), p.round + 1
  FROM pairs p SEMI JOIN best ON p.piece = best.piece LEFT JOIN chosen c ON p.spot = c.spot
  WHERE p.spot NOT IN (SELECT other FROM chosen))
)
SELECT piece, list(token ORDER BY spot) AS ids FROM step
WHERE (piece, round) IN (SELECT piece, max(round) FROM step GROUP BY piece)
GROUP BY piece ORDER BY piece
"""

DECODE_SQL = """
SELECT text_row, unhex(string_agg(hex, '' ORDER BY spot)) AS decoded
FROM token_rows JOIN vocabulary USING (token) GROUP BY text_row ORDER BY text_row
"""


class Codec:
    """One task's DuckDB tables of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        self._store("merges", dict(zip(("first_token", "second_token", "merged"), np.array(merges, np.int32).reshape(-1, 3).T)))
        self._store("vocabulary", {"token": pa.array(ranks.values(), pa.int32()), "hex": [t.hex() for t in ranks]})
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def _store(self, name: str, columns: dict) -> None:
        self.con.register("given", pa.table(columns))
        self.con.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.con.unregister("given")

    def _ask(self, sql: str, name: str, columns: dict) -> pa.Table:
        self.con.register(name, pa.table(columns))
        found = self.con.sql(sql).to_arrow_table()
        self.con.unregister(name)
        return found

    def _merge(self, pieces: pa.Array) -> pa.Array:
        sizes = pc.binary_length(pieces).to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
        following = np.arange(1, len(data) + 1)
        following[ends - 1] = -1
        return self._ask(ENCODE_SQL, "piece_bytes", {
            "piece": np.repeat(np.arange(len(pieces), dtype=np.int32), sizes), "spot": np.arange(len(data)),
            "next": following, "token": self.byte_ids[data]})["ids"].combine_chunks().cast(pa.list_(pa.int32()))

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """The token ids of each of some distinct, non-empty pieces."""
        pieces = pieces.cast(pa.binary())
        whole = np.array([self.ranks.get(p, -1) for p in pieces.to_pylist()], np.int32)
        rest = np.flatnonzero(whole < 0)
        known = np.flatnonzero(whole >= 0)
        parts = [pa.ListArray.from_arrays(pa.array(np.arange(len(known) + 1, dtype=np.int32)), pa.array(whole[known]))]
        open_pieces = pieces.take(pa.array(rest))
        group = np.cumsum(pc.binary_length(open_pieces).to_numpy(), dtype=np.int64) // PIECES_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(rest)] if len(rest) else []
        parts += [self._merge(open_pieces.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])]
        place = np.empty(len(pieces), np.int64)
        place[np.concatenate([known, rest])] = np.arange(len(pieces))
        return pa.concat_arrays(parts).take(pa.array(place))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of texts given as lists of pieces."""
        coded = texts.flatten().dictionary_encode()
        ids = self.encode_pieces(coded.dictionary).take(coded.indices)
        bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(texts), 0).to_numpy())])
        return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[bounds]), ids.flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids."""
        sizes = pc.list_value_length(ids).to_numpy().astype(np.int64)
        group = np.cumsum(sizes) // DECODED_TOKENS
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(ids)] if len(ids) else []
        out = []
        for a, b in zip(cuts, cuts[1:]):
            rows = ids.slice(a, b - a)
            tokens = rows.flatten()
            found = self._ask(DECODE_SQL, "token_rows", {
                "text_row": np.repeat(np.arange(b - a, dtype=np.int32), sizes[a:b]),
                "spot": np.arange(len(tokens), dtype=np.int32), "token": tokens})
            # Texts without tokens have no rows here.
            place = np.full(b - a, -1)
            place[found["text_row"].to_numpy()] = np.arange(len(found))
            out.append(pc.fill_null(found["decoded"].combine_chunks().cast(pa.binary()).take(
                pa.array(place, mask=place < 0)), b""))
        return pa.concat_arrays(out) if out else pa.array([], pa.binary())


def packed(ids: pa.ListArray) -> pa.Array:
    """Each list as little-endian 32-bit integers."""
    values = ids.flatten()
    start = ids.offsets[0].as_py()
    offsets = (ids.offsets.to_numpy().astype(np.int64) - start) * 4
    data = values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``n_tokens``, ``token_ids`` and ``decoded`` in place of columns so named.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers, as
    training jobs read them; ``decoded`` has the bytes that the ids stand for,
    which equal the text's. Special tokens' strings are ordinary text. Null and
    empty texts have no tokens; other columns and repeated rows are kept.
    ``vocabulary`` is a tiktoken rank file.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    docs = docs.drop("n_tokens", "token_ids", "decoded")
    names = docs.columns
    pieces = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit("(?U)" + SPLIT_PATTERN), F.lit(0))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        for batch in batches:
            ids = codec.encode(batch[len(names)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(names)], pc.list_value_length(ids).cast(pa.int64()), packed(ids), codec.decode(ids)],
                [*names, "n_tokens", "token_ids", "decoded"])

    schema = StructType([*docs.schema.fields]).add("n_tokens", "long").add("token_ids", BinaryType()).add("decoded", BinaryType())
    return docs.select("*", pieces.alias("text pieces")).mapInArrow(code, schema)
