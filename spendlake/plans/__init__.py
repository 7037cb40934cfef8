"""End-to-end jobs: each reads the billing tables from a folder and composes operators.

Every public job takes ``(spark, data_dir)`` plus keyword parameters with
defaults, and returns a DataFrame (lazy; nothing is collected).
"""
