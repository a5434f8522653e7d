"""Input table sources: Parquet folders, a catalog, a SQL database or text files."""
