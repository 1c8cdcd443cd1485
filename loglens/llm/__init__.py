"""Preparation of text corpora for training language models.

Each module holds one operator over plain DataFrames; ``queries`` applies them to
the tables of a data folder.
"""
