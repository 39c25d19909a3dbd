"""Operators for preparing language-model training data at scale.

Each module holds one operator with its own general interface; ``queries``
holds the jobs that apply them to whole table folders.
"""
