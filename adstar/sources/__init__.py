"""Readers and writers: raw landing tables, CSV exports, unparsed event
lines, stored tables and JDBC."""
