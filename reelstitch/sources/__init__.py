"""Readers and writers: Parquet tables, JSON and CSV deliveries, stored tables and JDBC."""
