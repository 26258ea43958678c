"""Readers and writers: input tables, the JSON-lines landing zone and the day-partitioned Parquet lake."""
