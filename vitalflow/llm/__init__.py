"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames.  Ready-to-run
functions of ``(spark, tables_dir)`` are in :mod:`vitalflow.llm.queries`.
"""
