"""Table readers and writers: Parquet, CSV, JDBC, snapshots and merge tables."""
