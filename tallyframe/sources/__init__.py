"""Readers and writers: declared-schema tables, text exports, committed tables."""
