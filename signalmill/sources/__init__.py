"""Data sources and sinks: the data lake, tables, CSV and JDBC."""
