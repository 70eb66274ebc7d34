"""``DataFrame -> DataFrame`` operators: the two cleaning chains, gold
aggregates, data quality checks, reports and capture cadence. They take and
return DataFrames and never read or write storage themselves."""
