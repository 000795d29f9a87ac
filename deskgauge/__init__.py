"""Workplace IT telemetry analytics on PySpark.

Four daily feeds (users, devices, applications and sentiments) are ingested, cleaned and turned
into indicator tables, analyses and models, using batch jobs or Structured Streaming.
"""
