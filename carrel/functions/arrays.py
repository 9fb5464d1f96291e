"""Array helpers with SQL-style null results instead of errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_pick(arr: Column, n: Column) -> Column:
    """The n-th element (1-based); null for a null array, n < 1 or n beyond the
    length.  ``element_at`` would raise out of range and count negatives from
    the end, so the guards come first."""
    return F.when(
        arr.isNotNull() & (n >= 1) & (n <= F.size(arr)),
        F.try_element_at(arr, n),
    )


def sorted_ids_or_null(ids: Column) -> Column:
    """Sorted array, or null when the collected array is empty."""
    return F.when(F.size(ids) > 0, F.sort_array(ids))
