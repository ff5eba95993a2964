"""Operators that turn a raw text corpus into training data for language models.

Document operators take a DataFrame with a `text` column and, where documented, an integer `doc_id`.
Unless noted otherwise, they preserve all input rows and columns and add their output columns,
replacing input columns with the same names. Empty input produces an empty result.
"""
