"""Preparation of language-model training text as Spark jobs.

Documents are a table with at least the columns ``doc_id`` and ``text``.  Every
operator selects the columns that it needs, so further columns, whatever their
names, change nothing.  ``doc_id`` is expected to be unique; a row that repeats
another gets the same result as that row.
"""
