"""I/O for input tables, CSV files, lake tables, versioned tables and scratch storage."""
