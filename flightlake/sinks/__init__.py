"""Writers: partitioned Parquet folders, catalog tables and exports."""
