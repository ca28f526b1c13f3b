"""Structured Streaming jobs that incrementally update a stored result as source files arrive.

Each job ingests the files added since its last run on the same ``store`` and returns the stored result.
Billing must never drop late data, so no job sets a watermark. Spark's state store holds only aggregates whose key
count is bounded by the time range; state that grows with the row count is kept in Parquet tables instead.
"""
