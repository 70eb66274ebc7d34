"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes the documents that its predecessor kept, as a Parquet table,
and returns those it keeps itself. ``run`` applies all stages to a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import byte_bpe, decontamination, jobs, near_duplicates, pseudonyms, quality
from fleetlake.llm.vocabulary import rank_file
from fleetlake.session import stored_result


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(spark, docs, tables_dir)
    return quality.score_quality(docs, model).where(f"score >= {jobs.GOOD_SCORE}").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    classes = stored_result(spark, "near_duplicates", lambda: near_duplicates.near_duplicate_classes(docs))
    return near_duplicates.one_of_each(docs, classes)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    by_text = docs.select(F.xxhash64("text").alias("doc_id"), "text")  # ids may be missing
    leaks = decontamination.contaminated(by_text, jobs.table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leak"], "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by linked pseudonyms of the same format."""
    return pseudonyms.pseudonymize(docs, jobs.pseudonym_key(spark))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn texts into token ids, each checked to decode to its text."""
    coded = byte_bpe.encode_and_decode(docs, rank_file())
    return coded.selectExpr("doc_id", "lang", "source", "n_tokens", "token_ids",
                            "decoded = cast(coalesce(text, '') AS binary) AS round_trip")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents that the stages keep. A stage's documents are
    deleted once its successor's are stored."""
    def kept_by(stages: list) -> DataFrame:
        if not stages:
            return jobs.table(spark, tables_dir, "documents")
        *earlier, (name, stage) = stages
        return stored_result(spark, name.replace(" ", "_"), lambda: stage(spark, kept_by(earlier), tables_dir))

    return kept_by(STAGES)
