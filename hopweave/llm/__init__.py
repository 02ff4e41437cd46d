"""Operators that turn a raw text corpus into training data for language models.

The operators take DataFrames and read only their documented columns, so other columns may have any
name. Unless documented otherwise, rows with a null id are ignored, null text is treated as empty,
and empty input produces empty output. Texts are never split or truncated, so task memory is
proportional to the longest text.

``jobs`` applies each operator to the tables in a data directory.
"""
