"""Readers for source files, and readers and writers for stored tables."""
