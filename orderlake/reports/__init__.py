"""Read-only analyses of the lake: each takes DataFrames and returns a DataFrame."""
