"""Operators that prepare web-scale text for language-model training.

Each module holds one operator as a DataFrame function and a job of the form
``fn(spark, data_dir) -> DataFrame`` that applies it to the tables in a folder.
"""
