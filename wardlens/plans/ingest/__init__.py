"""Ingestion of source files and raw tables into the three clean tables."""
