"""Writers: Parquet tables, CSV folders and JSON document collections."""
