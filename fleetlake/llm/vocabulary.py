"""Byte-level BPE vocabularies in tiktoken's rank-file form."""

from __future__ import annotations

import base64
import os

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The pattern that parts a text into pieces before merging; it belongs to the
# vocabulary's training and must not be changed.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Each token's bytes and rank, which is also its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
