"""Batch jobs. Each writes to a ``TableStore``, so a failed job leaves the previous output intact."""
