"""Table I/O: declared schemas, raw tables, CSV parsing and Parquet storage."""
