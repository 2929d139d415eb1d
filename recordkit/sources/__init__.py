"""Readers and writers: Parquet tables, JSON records and relational databases."""
