"""Readers for the project's tables and for text, CSV, message, JDBC and catalog sources."""
