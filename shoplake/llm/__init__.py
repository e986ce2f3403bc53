"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to stored tables.
"""
