"""Structured Streaming versions of the data quality jobs.

Billing records can arrive months late and must not be dropped, so no job sets a watermark. Each
job's output converges to that of its batch counterpart, regardless of arrival order, micro-batch
boundaries or restarts.
"""
