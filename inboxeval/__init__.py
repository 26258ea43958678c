"""inboxeval: Spark jobs that score, warehouse and audit LLM email-triage evaluation logs.

The package is organised by role:

* ``sources``   -- readers for the input tables, the landing zone of JSON lines and the Parquet lake.
* ``functions`` -- reusable ``Column`` expressions (label normalisation, JSON salvage, rubric lookups).
* ``operators`` -- ``DataFrame -> DataFrame`` transforms: extraction, grading, episode scans, marts, checks.
* ``plans``     -- end-to-end jobs ``(spark, tables_dir, ...) -> DataFrame`` that read tables and compose operators.
* ``streaming`` -- Structured Streaming jobs for incremental compaction, live metrics and re-scoring.
"""

__version__ = "0.1.0"
