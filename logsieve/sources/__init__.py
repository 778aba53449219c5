"""Readers for the log tables, text files and exported search responses, and
the routed document store."""
