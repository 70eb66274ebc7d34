"""Tokens per section against a loop over single bytes. All texts are made up for the test."""

import random
from collections import Counter

import tiktoken

from fleetlake.llm import token_counts
from fleetlake.llm.vocabulary import SPLIT_PATTERN, rank_file, read_ranks


def test_sections_own_the_tokens_their_bytes_say(spark):
    draw = random.Random(8)
    docs = [[draw.choice(["hel", "lo wor", "", None, "ld\n\n", "\nx", " é日本", "1234", "in", "ter", "nation", "al "])
             for _ in range(draw.randrange(1, 30))] for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id long, sections array<string>")
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file()), special_tokens={})
    counts = {}
    for rule in token_counts.RULES:
        counts[rule] = {r.doc_id: r.section_tokens for r in token_counts.section_token_counts(rows, rank_file(), rule).collect()}
        for doc_id, sections in enumerate(docs):
            owners = [i for i, s in enumerate(sections) for _ in (s or "").encode()]
            want, at = [0] * len(sections), 0
            for token in encoding.encode_ordinary("".join(s or "" for s in sections)):
                size = len(encoding.decode_single_token_bytes(token))
                held = Counter(owners[at:at + size])
                want[owners[at] if rule == "first" else min(held, key=lambda i: (-held[i], i))] += 1
                at += size
            assert counts[rule][doc_id] == want
    assert counts["first"] != counts["largest"]
