"""Schema definitions and I/O for the warehouse's Parquet tables."""
