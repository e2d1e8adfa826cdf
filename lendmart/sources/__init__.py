"""I/O for CSV sources, Parquet tables and the shared working directory."""
