"""Structured Streaming jobs over landed files, with checkpointed progress and
replay-safe state under each job's root folder."""
