"""Operators that prepare text corpora for language-model training: filtering,
deduplication, privacy, tokenization and scoring, each as a Spark job."""
