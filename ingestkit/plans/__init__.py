"""Batch jobs.  Each public job takes ``(spark, folder)``, where ``folder``
holds the ingestion tables as ``<name>.parquet``, and returns a DataFrame.
The DataFrame-level transforms they are built from are public too, so the
streaming jobs and callers with their own tables can reuse them."""
