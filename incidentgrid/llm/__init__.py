"""Preparation of text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame,
and a thin query of ``(spark, folder)`` that applies it to the landed tables.
"""
