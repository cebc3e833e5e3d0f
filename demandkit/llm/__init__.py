"""Prepare training data from a raw text corpus: cleaning, deduplication, mixing and tokenization.

Operators take and return DataFrames. Documents have an integer `doc_id` and a `text` column. Each
operator's docstring describes how it handles nulls, empty texts, ties and duplicate rows. Empty
input always produces empty output, and texts are never truncated.

Intermediate tables are written to the session's shared directory, so losing an executor only
requires rerunning its tasks. Nothing else in the library depends on this package.
"""
