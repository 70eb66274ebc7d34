"""Jobs: operators wired to stored tables by path, taking ``(spark,
tables_dir, ...)`` and returning a DataFrame, plus the sinks, catalog objects
and the scheduled flow."""
