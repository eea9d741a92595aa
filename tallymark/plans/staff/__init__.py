"""Staff export queries and employee bonus calculation."""
