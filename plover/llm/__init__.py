"""Operators for preparing language-model training data, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to whole tables.
"""
