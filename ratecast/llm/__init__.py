"""Operators that turn a corpus of documents into training data for language models.

All operators take and return DataFrames. Documents require ``doc_id`` and ``text`` columns; a null
text is treated as empty. Other columns pass through unchanged, except that an operator's documented
output columns overwrite input columns of the same name. Nothing else in the library imports this package.
"""
