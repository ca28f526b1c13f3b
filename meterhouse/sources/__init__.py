"""Source table schemas and readers for Parquet directories, databases and streams."""
