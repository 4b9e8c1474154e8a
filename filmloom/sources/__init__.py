"""I/O for Parquet tables, CSV files, JSON requests and the shared working directory."""
