"""Preparing text corpora for language-model training.

Each module is one operation on DataFrames, usable on any table with the named
columns; ``chisel.llm.jobs`` applies them to the stored tables.  Tables that an
operation needs more than once are written below ``spark.checkpoint.dir``, so a
lost executor costs only its own tasks.
"""
