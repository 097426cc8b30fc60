"""Training-data operators for large text corpora.

Each module holds one operator, a general function from DataFrame to DataFrame,
and the job that applies it to a folder of tables. Nothing outside this package
imports it.
"""
