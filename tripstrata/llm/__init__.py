"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless its docstring says otherwise:

* Null text is treated as an empty string, and text is never truncated.
* A null or duplicate ``doc_id`` is passed through, and a duplicate row counts as another copy of its text.
* Other columns never affect the result. An operator that adds columns overwrites those with the same name.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
