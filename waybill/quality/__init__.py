"""Data quality checks and reconciliations that report invalid input and data dropped by the jobs."""
