"""Structured Streaming jobs that update stored tables as files arrive.

No job uses a watermark, so late-arriving lines are always included, as in the daily refresh. Spark's
state store holds only state bounded by the number of calendar days. State that grows with the data,
such as previously seen ids, is stored in tables where each batch reads and rewrites only its own key range.
"""
