"""Preparing text corpora for language models: copies, languages, quality, secrets, tokens, mixing.

Operators take and return DataFrames; ``queries`` applies each one to the tables of a folder.
"""
