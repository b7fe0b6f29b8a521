"""Corpus preprocessing for language-model training: filtering, deduplication, redaction, mixing and tokenisation.

Operators take and return DataFrames. Those that add columns overwrite input columns with the same names
and pass the rest through unchanged; those that return a new table ignore extra input columns.
Texts are never truncated, and an empty input produces an empty result.
`queries` applies each operator to a directory of tables.
"""
