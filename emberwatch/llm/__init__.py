"""LLM training data preparation: filtering, deduplication, scoring, formatting and mixing.

Operators take and return DataFrames. They select only the columns they need, so other input columns
never collide with the ones they add. Nothing else in the library depends on this package.
"""
