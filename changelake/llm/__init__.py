"""Preparation of text, page and vector corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the
``documents``, ``pages`` and ``embeddings`` tables of a data folder.
"""
