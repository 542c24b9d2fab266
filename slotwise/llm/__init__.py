"""Preparing text corpora for training language models, as Spark jobs.

Every operator takes a DataFrame and returns one. ``queries`` applies each
of them to the stored tables.
"""
