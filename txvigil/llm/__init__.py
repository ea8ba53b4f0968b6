"""Operators that turn a corpus of documents into language-model training data.

Each module holds one operator with its own interface; ``queries`` applies the
operators to a folder of landed tables with production parameters.  A document
table has the columns ``doc_id`` and ``text``; further columns are carried or
ignored as each operator states.
"""
