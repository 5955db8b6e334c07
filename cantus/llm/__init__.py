"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface, and a thin job of
``(spark, folder)`` that applies it to a table of the folder and returns a digest.
"""
