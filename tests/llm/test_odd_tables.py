"""Every operator and pipeline stage on empty tables, and on rows with nulls,
repeats, empty and long texts and extra columns whose names clash.

All texts, labels and items are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import byte_bpe, decontamination, jobs, katz, near_duplicates, pseudonyms, quality, repeated_passages, token_counts
from fleetlake.llm.vocabulary import rank_file
from fleetlake.session import checkpoint_root

CLASHING = ("places", "prefixes", "shape", "size", "links", "root", "copies", "block", "tree", "piece", "token", "tokens", "start",
            "held_out", "label", "kept", "count", "window", "hash", "item", "sections_", "class_id", "weight", "n", "id")
WORDS = "the quick brown fox jumps over a lazy dog while seven wise owls watch from old trees near this quiet river".split()


def text(seed, n):
    return " ".join(WORDS[(seed * i * i + 3 * i + seed) % len(WORDS)] + str((seed + i) % 7) for i in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    shared = text(5, 90)
    rows = [(1, text(1, 100)), (2, text(1, 100)), (3, None), (4, ""), (5, " \n\t "), (6, "x" * 30000), (7, text(2, 20000)),
            (8, text(3, 40) + " " + shared), (9, shared + " " + text(4, 60)), (10, "\U0001f642\u0000é"),
            (None, text(1, 100)), (None, None), (11, text(6, 50)), (11, text(6, 50))]
    docs = spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    return docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(CLASHING)])


def items(spark):
    return spark.createDataFrame([(1, text(5, 30)), (1, text(5, 30)), (2, None), (None, "a b"), (3, "")], "item_id long, text string")


OPERATORS = {
    "pseudonyms": lambda spark, docs: pseudonyms.pseudonymize(docs, "key"),
    "token ids": lambda spark, docs: byte_bpe.encode_and_decode(docs, rank_file()),
    "section tokens": lambda spark, docs: token_counts.section_token_counts(docs.withColumn("sections", F.split("text", "\n")), rank_file()),
    "language model": lambda spark, docs: katz.score_texts(docs.withColumn("learn", F.col("doc_id") % 3 != 0)),
    "near-duplicates": lambda spark, docs: near_duplicates.near_duplicate_classes(docs),
    "repeated passages": lambda spark, docs: repeated_passages.without_repeats(docs),
    "quality": lambda spark, docs: quality.score_quality(docs, quality.train(
        docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(spark, odd, name):
    rows = odd.select("doc_id").distinct() if name == "language model" else odd  # it takes rows of one id for copies
    assert len(OPERATORS[name](spark, odd).collect()) == rows.count()
    assert OPERATORS[name](spark, odd.limit(0)).collect() == []


def test_items_in_odd_documents(spark, odd):
    found = decontamination.contaminated(odd, items(spark)).select("doc_id", "item_id").distinct().collect()
    assert {(8, 1), (9, 1)} <= {tuple(r) for r in found} and {r.doc_id for r in found} <= {8, 9}
    assert decontamination.contaminated(odd.limit(0), items(spark)).count() == 0
    assert decontamination.contaminated(odd, items(spark).limit(0)).count() == 0


@pytest.fixture(scope="module")
def tables(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, i % 2, 0) for i in range(12)] + [(3, None, None), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items(spark).write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_and_empty_tables(spark, odd, tables, name, stage):
    for docs in (odd, odd.limit(0)):
        got = stage(spark, docs, tables)
        assert got.count() <= docs.count()
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert got.columns == docs.columns


def test_leaks_without_an_id_are_dropped(spark, tables):
    leak = items(spark).where("item_id = 1").first().text
    docs = spark.createDataFrame([(None, f"before {leak} after"), (None, "clean"), (None, None), (1, leak), (2, "clean")], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, tables).collect()
    assert sorted(map(str, map(tuple, kept))) == ["(2, 'clean')", "(None, 'clean')", "(None, None)"]


def test_pipeline_keeps_one_clean_copy(spark, tables, odd, monkeypatch):
    odd.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tables}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline.jobs, "GOOD_SCORE", 0.0)  # so few labels teach nothing
    got = corpus_pipeline.run(spark, tables).collect()
    assert all(r.round_trip for r in got)
    assert sorted(r.doc_id for r in got if r.doc_id) == [1, 3, 4, 5, 6, 7, 10, 11]


def test_only_results_stay_stored(spark, tables):
    root = f"{checkpoint_root(spark).removeprefix('file:')}/fleetlake"
    stored = lambda: {f"{kind}/{run}" for kind in os.listdir(root) for run in os.listdir(f"{root}/{kind}")}
    for job in (jobs.group_near_duplicates, jobs.remove_repeated_passages, jobs.score_language, corpus_pipeline.run):
        before = stored()
        job(spark, tables)
        assert len(stored() - before) == 1, (job, stored() - before)
