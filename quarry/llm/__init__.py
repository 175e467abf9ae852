"""Operators for preparing language-model training data, one module per operator.

Each module has a general operator that takes DataFrames, and a thin job that takes
``(spark, root)`` and applies it to a whole table in the folder ``root``.
"""
