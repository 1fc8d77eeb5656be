"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a general function over DataFrames and, beside it,
a job taking ``(spark, tables_dir)`` that applies it to a whole table.
"""
