"""Organization jobs: resource counts, account health checks, and relationships between organizations."""
