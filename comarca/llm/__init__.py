"""Operators that prepare text, pages and vectors for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables.
"""
