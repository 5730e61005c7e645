"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where
it needs them, ``lang`` and ``source``) and returns a DataFrame. Column names
can be passed where a table calls them otherwise. ``queries`` holds the
reports that run each operator over a folder of tables.
"""
