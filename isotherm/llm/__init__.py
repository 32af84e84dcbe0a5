"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to
whole tables of a folder.
"""
