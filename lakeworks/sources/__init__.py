"""Readers and writers: tables, delimited text, CSV, Markdown corpora and snapshots."""
