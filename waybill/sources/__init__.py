"""Read feeds and raw files, and publish tables, on any file system that Spark supports."""
