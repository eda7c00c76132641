"""Operators that prepare text for training language models.

Each module holds one operator and its query of (spark, folder). Nothing else
in the library imports this subpackage.
"""
