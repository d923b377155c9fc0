"""Operators that prepare a text corpus for training a language model.

They take documents (``doc_id``, ``text``) and follow the conventions in ``documents``. Nothing
else in the library depends on this package.
"""
