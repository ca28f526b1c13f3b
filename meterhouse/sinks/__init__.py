"""Output sinks: report file directories and tables that are updated incrementally in batches."""
