"""Customer master data: change history, source conflicts and duplicate detection."""
