"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, plus the job that
applies it to a folder of tables.
"""
