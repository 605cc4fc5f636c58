"""Read-only analytics: the dashboard, sales, delivery and customer reports, and approximate aggregates."""
