"""Readers and writers: Parquet tables, text, CSV and JSON files, the
message log, wide-column cells and JDBC tables."""
