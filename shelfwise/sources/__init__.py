"""I/O for CSV files, Parquet tables, saved models and shared scratch space."""
