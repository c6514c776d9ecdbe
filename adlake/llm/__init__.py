"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function of DataFrames with its parameters,
and beside it a thin report ``(spark, tables_dir) -> DataFrame`` that applies
the operator to a whole table with production settings.
"""
