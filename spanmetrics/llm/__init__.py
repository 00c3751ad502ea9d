"""Operators that turn a crawl of documents into language-model training data.

Each module holds one operator with its general interface; ``queries`` applies
them to whole tables of a data folder.
"""
