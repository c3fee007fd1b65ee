"""Table sinks: a versioned Parquet warehouse, partitioned directories or a JDBC database."""
