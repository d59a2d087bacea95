"""Readers of the landed tables, report versioning and data-lake sinks."""
