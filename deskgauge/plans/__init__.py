"""Batch jobs that read, transform and write tables: loads, refreshes, merges and backfills."""
