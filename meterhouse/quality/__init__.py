"""Data quality jobs that measure issues in the source tables before they affect reports."""
