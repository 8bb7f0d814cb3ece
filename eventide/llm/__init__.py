"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and a job that applies it to the tables
of a data folder. Nothing else in the library depends on this package.
"""
