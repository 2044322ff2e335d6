"""Readers and writers for payroll tables and results: Parquet, catalog tables, JDBC and delimited text."""
