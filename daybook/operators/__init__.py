"""DataFrame-to-DataFrame operators: run selection, lookups, trends, change logs and merges."""
