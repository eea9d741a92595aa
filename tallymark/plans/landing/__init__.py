"""Ingestion of small CSV files from branches, with unreliable headers and quoting."""
