"""Readers and writers: raw files, stored tables, views, archives and the report topic."""
