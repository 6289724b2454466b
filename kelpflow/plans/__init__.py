"""Jobs over the stored tables: each takes (spark, base folder) and returns a DataFrame."""
