"""Maps from entries that may repeat a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_of_last(entries: Column) -> Column:
    """``array<struct<key, value>>`` → map, in which the last value of a repeated key wins; null keys are left out."""
    keys = F.transform(entries, lambda e: e["key"])

    def is_last(entry: Column, at: Column) -> Column:
        later = F.slice(keys, at + 2, F.size(keys))
        return entry["key"].isNotNull() & ~F.coalesce(F.array_contains(later, entry["key"]), F.lit(False))

    return F.map_from_entries(F.filter(entries, is_last))
