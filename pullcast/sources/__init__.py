"""Table I/O: declared schemas, CSV, Parquet partitioned by project, and keyed tables."""
