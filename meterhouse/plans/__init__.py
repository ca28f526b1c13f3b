"""Lazy query plans that build the four reports from the source tables, and transformations shared with other jobs."""
