"""Operators that prepare a text corpus for training a language model.

The subpackage is optional: nothing else in the library imports it. Its operators take documents
as a DataFrame with the columns ``doc_id`` (bigint) and ``text``. Reporting operators ignore any
other columns; operators that filter or transform documents preserve the input columns.
"""
