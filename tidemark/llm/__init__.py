"""Operators that prepare text corpora for model training.

Each module holds one operator with a general interface; ``queries`` applies them to whole tables.
"""
