"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Each module holds one operator, and
``queries`` applies them to a data folder. Nothing else in the library depends on this package.
"""
