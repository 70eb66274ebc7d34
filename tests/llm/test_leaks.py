"""Benchmark items in documents against sets of word runs. All texts are made up for the test."""

import random

from fleetlake.llm.decontamination import contaminated


def runs(text):
    words = text.lower().replace(",", " ").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_leaks_equal_all_pairs_of_shingle_sets(spark):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([6, 20, 60, 150])))) for i in range(40)]
    docs = []
    for i in range(300):
        copy = draw.choice(items)[1].split()
        for _ in range(draw.randrange(4)):  # altered words take whole runs with them
            copy[draw.randrange(len(copy))] = "Changed"
        parts = [draw.choices(words, k=draw.randrange(800)), copy, draw.choices(words, k=draw.randrange(300))]
        docs.append((i, ", ".join(" ".join(p) for p in parts)))
    want = {}
    for doc_id, text in docs:
        held = runs(text)
        for item_id, item in items:
            share = len(runs(item) & held) / len(runs(item))
            if share >= 0.8:
                want[doc_id, item_id] = round(share, 9)
    got = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): round(r.containment, 9) for r in got.collect()} == want
    assert len(set(want.values())) > 3 and len(want) < len(docs)
