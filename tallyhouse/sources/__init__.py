"""Read source extracts and files, and write the warehouse's Parquet tables."""
