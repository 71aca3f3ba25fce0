"""Reading and writing tables: declared-schema readers, versioned Parquet tables, JDBC tables."""
