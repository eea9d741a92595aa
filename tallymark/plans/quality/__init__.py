"""Reconciliation of the CRM, billing and analytics systems, from raw CSV files to a trust score."""
