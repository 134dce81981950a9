"""Compact fingerprint-to-count hash tables that are small enough to broadcast and support vectorized lookups."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from curbside.llm.tasks import cache_per_worker


@dataclass(frozen=True)
class FingerprintTable:
    """An open-addressing hash table with a load factor of at most 0.25. Values are positive; 0 marks an empty slot."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> "FingerprintTable":
        """Build a table from keys and their values. The keys must be distinct."""
        capacity = 1 << max(4 * len(keys) - 1, 1).bit_length()
        table = cls(
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.min_scalar_type(values.max(initial=0))),
        )
        slots = table._home(keys)
        while len(keys):
            is_empty = table.values[slots] == 0
            table.keys[slots[is_empty]] = keys[is_empty]
            inserted = table.keys[slots] == keys
            table.values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % capacity
        return table

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        result = np.zeros(len(keys), np.int64)
        slots = self._home(keys)
        pending = np.flatnonzero(self.values[slots])
        slots = slots[pending]
        while len(pending):
            values = self.values[slots]
            resolved = (self.keys[slots] == keys[pending]) | (values == 0)
            result[pending[resolved]] = values[resolved]
            pending = pending[~resolved]
            slots = (slots[~resolved] + 1) % len(self.keys)
        return result

    def broadcast(self, spark: SparkSession) -> Callable[[], "FingerprintTable"]:
        """Broadcast the table and return a function that tasks call to access it."""
        return cache_per_worker(spark, FingerprintTable, self.keys, self.values)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self.keys) - 1)
