"""Preparation of language-model training data: filtering, de-duplication, scoring and packing.

Each module holds one operator over plain DataFrames and a thin job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
