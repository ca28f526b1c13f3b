"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames. Documents are rows with ``doc_id`` and ``text`` columns. Operators that add
columns overwrite existing columns of the same name and pass all others through. :mod:`meterhouse.llm.queries`
applies the operators to a directory of tables. The rest of the library doesn't depend on this package.
"""
