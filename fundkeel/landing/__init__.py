"""Ingestion of CSV extracts into typed raw tables, as a full reload or incrementally per delivery."""
