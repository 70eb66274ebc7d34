"""Readers: stored Parquet tables by name, feed responses (table rows or landed
files) parsed as VARIANT, and landed CSV batch files (whole file texts)."""
