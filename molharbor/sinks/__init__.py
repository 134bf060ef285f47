"""Output sinks: versioned Parquet tables, compound stores and the load journal."""
