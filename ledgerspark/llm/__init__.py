"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface: DataFrames and
column names in, DataFrames out. ``jobs`` applies them to a folder that holds
the tables ``documents``, ``pages`` and ``labels``.
"""
