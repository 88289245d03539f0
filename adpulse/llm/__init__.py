"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames, plus a thin
function of ``(spark, tables_folder)`` that applies it to a whole table.
"""
