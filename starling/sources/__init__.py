"""Readers and writers: raw extracts, CSV, text, catalog tables and JDBC."""
