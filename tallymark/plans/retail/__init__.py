"""Retail sales: build a star schema and reports from a denormalized export of order lines."""
