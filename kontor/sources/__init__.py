"""Readers and writers: declared table schemas, tenant scans, delimited text,
sheet sets and report sinks."""
