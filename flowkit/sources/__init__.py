"""Batch sources and sinks: tables, files, JDBC, catalog and Hadoop formats."""
