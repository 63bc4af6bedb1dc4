"""Batch operators: temporal joins, ordered scans, merges and table rewrites."""
