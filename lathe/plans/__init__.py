"""End-to-end jobs over the raw exports; each takes (spark, source folder) and returns a DataFrame."""
