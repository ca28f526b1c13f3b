"""Standalone jobs that expose the four reports' intermediate results, for tracing a metric back to its source rows.

Each stage uses the same operators as its report.
"""
