"""Data sources and sinks: CSV extracts, Parquet tables and the warehouse database."""
