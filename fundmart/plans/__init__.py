"""Fund-specific plans: cleaning, star schema, reports and analytics."""
