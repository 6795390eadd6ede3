"""DataFrame operators: each takes DataFrames (or a Store) and returns a lazy DataFrame."""
