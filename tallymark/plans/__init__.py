"""Batch jobs, with one package per domain.

In each package, ``queries`` and ``drilldowns`` contain predefined reports over a directory of input
tables, and ``sql`` contains their reference SQL. Reports that write tables store them under
``base`` or, if it is omitted, in scratch space that lasts until the application ends.
"""
