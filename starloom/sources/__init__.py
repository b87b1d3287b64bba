"""Readers and writers: Parquet, JSON Lines and CSV files, landed pages, the warehouse and JDBC."""
