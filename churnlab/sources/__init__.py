"""Readers and writers: declared-schema table scans, raw feed parsing, sinks."""
