"""Preparation of language-model training text: filtering, deduplication, mixing, sharding, formatting.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables of a folder and reports compact, comparable results.
"""
