"""Drift monitoring for billing volume, amounts and customers."""
