"""Preparing text corpora for language-model training.

Every module takes DataFrames and returns DataFrames; no other part of the
library imports this package.
"""
