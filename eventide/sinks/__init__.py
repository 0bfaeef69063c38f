"""Sinks: keyed snapshot tables, delimited text, cells, JDBC and partitioned files."""
