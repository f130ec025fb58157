"""Readers and writers: table folders, JSON-lines dumps, label CSVs, Parquet staging, report CSVs."""
