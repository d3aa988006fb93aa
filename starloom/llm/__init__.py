"""Operators that prepare text collections for language-model training.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to the ``documents``, ``pages`` and ``benchmark``
tables of a data folder.
"""
