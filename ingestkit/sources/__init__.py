"""Readers for the ingestion tables, file stores and streams."""
