"""Individual pipeline steps exposed as standalone queries over a data folder.

Each query runs the pipeline code up to that step, which helps trace a value back to its source.
"""
