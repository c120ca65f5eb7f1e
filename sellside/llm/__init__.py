"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to stored tables. Texts may be null (read as empty) and input
frames may carry any further columns.
"""
