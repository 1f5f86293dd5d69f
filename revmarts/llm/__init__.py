"""Operators that prepare a text corpus for training language models.

Every operator takes DataFrames and returns DataFrames. Modules whose
docstring says "native" use only Spark's own expressions; the others process
Arrow batches inside Spark tasks. ``queries`` holds one ready-made job per
operator over a folder with a ``documents`` table.
"""
