"""Readers and writers for CSV exports, JSON messages, topics and stored tables."""
