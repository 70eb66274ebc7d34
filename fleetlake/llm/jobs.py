"""The corpus jobs with their production settings, each over whole tables:
``job(spark, tables_dir)`` returns its full result."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import byte_bpe, decontamination, host_reputation, katz, main_text, near_duplicates, nearest_vectors
from fleetlake.llm import prefix_trie, pseudonyms, quality, ranked_search, repeated_passages, token_counts
from fleetlake.llm.host_reputation import Rule
from fleetlake.llm.vocabulary import rank_file
from fleetlake.session import stored_copy, stored_result

HOST_RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
              Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]
GOOD_SCORE = 0.3
PSEUDONYM_KEY_SETTING = "spark.fleetlake.secret.pseudonyms"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def remainder(doc_id: Column, parts: int) -> Column:
    """Deals documents to folds: crc32 of the id's text modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def judge_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per web page. The number in a page's url path is its document,
    whose labels tell the outcome: good if of quality and not toxic."""
    pages, labels = table(spark, tables_dir, "pages"), table(spark, tables_dir, "labels")
    number = F.regexp_extract(host_reputation.url_path(F.col("url")), "/([0-9]{1,18})[^/0-9]*/?$", 1)
    outcomes = pages.select("url", number.try_cast("long").alias("doc_id")).join(labels, "doc_id").select(
        "url", F.when(F.col("quality").isNotNull(), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")).alias("good"))
    return host_reputation.judge_pages(pages, outcomes, HOST_RULES)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that the session's setting holds. Without it every call gets
    a new one, so pseudonyms are linked within one result but not beyond it."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, None) or secrets.token_hex(16)


def pseudonymize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their personal data replaced by linked pseudonyms."""
    return pseudonyms.pseudonymize(table(spark, tables_dir, "documents"), pseudonym_key(spark))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_and_decode(docs, rank_file())
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def count_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document by line; a token across a line break belongs to
    the line it begins in."""
    lines = table(spark, tables_dir, "documents").select("doc_id", F.split("text", "(?<=\n)", -1).alias("sections"))
    return token_counts.section_token_counts(lines, rank_file())


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a language model learned from
    all but a held-out seventh of them."""
    held_out = remainder(F.col("doc_id"), 7) == 2
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    return stored_result(spark, "language_scores", lambda: katz.score_texts(docs).withColumn("held_out", held_out))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near-duplicates and its number of links."""
    docs = table(spark, tables_dir, "documents")
    return stored_result(spark, "near_duplicates", lambda: near_duplicates.near_duplicate_classes(docs))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages that occur elsewhere too."""
    docs = table(spark, tables_dir, "documents")
    return stored_result(spark, "repeated_passages", lambda: repeated_passages.without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_vectors.nearest_by_inner_product(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontamination.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.AttentionModel | None:
    """Trained on ``labels.quality`` of the documents outside the held-out fifth."""
    labels = table(spark, tables_dir, "labels").where(remainder(F.col("doc_id"), 5) != 0)
    return quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and prediction of every document; ``held_out`` marks those
    whose labels were not used."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, docs, tables_dir))
    return scored.select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def rank_documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item by their terms."""
    return ranked_search.best_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=20)


def count_shared_beginnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct beginning of the conversations and what sharing it saves.
    Up to five first turns come from the conversation's group of a hundred."""
    with stored_copy(prefix_trie.numbered_turns(table(spark, tables_dir, "conversations")), "numbered_turns") as turns:
        return prefix_trie.prefix_nodes(prefix_trie.with_shared_heads(turns, group=100, longest=5))
