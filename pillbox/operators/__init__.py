"""DataFrame operators: each takes snapshot DataFrames and returns a DataFrame."""
