"""Operators that prepare text corpora for language-model training.

Each module holds one operator and, at its end, the job that applies it to a table folder.
"""
