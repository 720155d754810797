"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of texts (``doc_id``, ``text`` and
whatever else the table carries) and the report that applies it to the
``documents`` or ``pages`` table of a folder.
"""
