"""Column expressions shared across the package: bounding boxes, speed bands,
periods of day, row hashes and time differences, all built-in Spark
expressions."""
