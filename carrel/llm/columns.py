"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used.

    Inside a lambda of a higher-order function a plain expression would be
    computed again for every element; a lambda's own argument is not.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
