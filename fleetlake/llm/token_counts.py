"""Count the tokens of each section of a document, exactly as a model sees them.

Encoding sections one by one gives other tokens at their borders than encoding
the document. Here each document is encoded once and whole; its tokens' spans
are joined with the sections' spans, and a token that crosses a border is
allotted by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.vocabulary import SPLIT_PATTERN, read_ranks

RULES = ("first", "largest")


def allot(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section. Token i spans the positions from its predecessor's
    end to its own; so do sections, which together cover the same text.

    ``first`` gives a crossing token to the section it begins in, ``largest``
    to the section that holds most of it, the earlier one among equals.
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    # Sections end after their last position, so empty ones own no position.
    section = np.searchsorted(section_ends, starts, "right")
    if rule == "largest":
        begin = np.concatenate([[0], section_ends[:-1]])
        for i in np.flatnonzero(token_ends > section_ends[section]):
            last = np.searchsorted(section_ends, token_ends[i], "left")
            reach = np.arange(section[i], last + 1)
            held = np.minimum(section_ends[reach], token_ends[i]) - np.maximum(begin[reach], starts[i])
            section[i] = reach[held.argmax()]
    return np.bincount(section, minlength=len(section_ends))


def section_token_counts(docs: DataFrame, vocabulary: str, rule: str = "first") -> DataFrame:
    """(doc_id, n_tokens, section_tokens) for each row of ``docs``.

    ``docs``: doc_id and ``sections``, an array of strings that make up the
    document when put end to end (fields, lines, turns, with what parts them);
    other columns are ignored. ``section_tokens`` has one count per section, in
    order, and sums to ``n_tokens``. A null section counts as empty, null or no
    sections give an empty list and no tokens, repeated rows are counted each.
    ``vocabulary`` is a tiktoken rank file.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        length = np.zeros(max(ranks.value.values()) + 1, np.int64)
        for token, rank in ranks.value.items():
            length[rank] = len(token)
        for batch in batches:
            totals, counts = [], []
            for sections in batch["sections"]:
                parts = [(s or "").encode() for s in sections.as_py() or []]
                tokens = encoding.encode_to_numpy(b"".join(parts).decode(), disallowed_special=())
                ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
                totals.append(len(tokens))
                counts.append(allot(np.cumsum(length[tokens]), ends, rule) if len(tokens) else np.zeros(len(parts), np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "n_tokens", "section_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "sections")
    return rows.mapInArrow(count, "doc_id long, n_tokens long, section_tokens array<long>")
