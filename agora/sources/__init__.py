"""Readers for the raw line tables and the post stream, and result sinks."""
