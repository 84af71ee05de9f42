"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables.  Text work runs inside Arrow-batched tasks on the bytes of
whole columns; everything that crosses documents is a Spark join, aggregate or
range partitioning.
"""
