"""Ingestion jobs for database extracts, delivered fact files, and the current facts table."""
