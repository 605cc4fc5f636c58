"""Flattened Arrow batches of time series for vectorised fitting with NumPy."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialise the fitting code with each task, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


class SeriesBatch:
    """Non-empty series flattened into one array; ``owner`` maps each point to its series index."""

    def __init__(self, list_array: pa.ListArray):
        self.points = list_array.flatten().to_numpy(zero_copy_only=False)
        self.sizes = list_array.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def sum(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def median(self, values: np.ndarray) -> np.ndarray:
        ordered = values[np.lexsort((values, self.owner))]
        return (
            ordered[self.starts + (self.sizes - 1) // 2]
            + ordered[self.starts + self.sizes // 2]
        ) / 2
