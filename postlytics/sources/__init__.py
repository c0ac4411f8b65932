"""Readers and writers: tables, JSON archives, CSV exports, text logs, streams."""
