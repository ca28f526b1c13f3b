"""Ad spend jobs: campaign cost allocation, statements, billing report audits, and trends."""
