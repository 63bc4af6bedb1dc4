"""A streaming order lakehouse on plain Spark and Parquet.

JSON messages from two topics are ingested into raw tables, joined into a curated table and
upserted into a processed table that holds the latest record for each order.
"""
