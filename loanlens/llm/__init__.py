"""Preparation of text corpora for language-model training.

Each module holds one operator on Spark DataFrames; `queries` applies them to
a folder of corpus tables with production settings.
"""
