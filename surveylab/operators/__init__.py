"""DataFrame operators: each takes and returns a DataFrame (or a small result table)."""
