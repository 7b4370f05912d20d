"""Input table definitions, readers for Parquet tables and exported files, and output sinks."""
