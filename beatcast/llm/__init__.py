"""Preparing text corpora for language-model training.

Each module holds one operator: a function from documents to a DataFrame, and the job
``(spark, data_dir) -> DataFrame`` that applies it to the ``documents`` (or ``pages``)
table of a data folder. Nothing outside this package imports it.
"""
