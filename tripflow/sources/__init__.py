"""Readers of the raw tables and of text files, and text sinks."""
