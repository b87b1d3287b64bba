"""Operators for preparing language-model training data with Spark.

Each module holds one operator on ordinary DataFrames; ``starloom.llm.jobs`` applies
them to a folder of corpus tables.
"""
