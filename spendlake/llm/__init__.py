"""Preparing text corpora for model training: filters, deduplication, tokenising.

Every operator takes and returns DataFrames.  Operators that need Python run it
inside tasks on Arrow batches, so the package must be importable on executors.
"""
