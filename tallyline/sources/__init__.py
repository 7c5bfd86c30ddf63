"""Readers and writers: catalog tables, delimited files, JDBC databases and landed files."""
