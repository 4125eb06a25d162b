"""I/O for tables, raw CSV files, scratch space and tables that support upserts."""
