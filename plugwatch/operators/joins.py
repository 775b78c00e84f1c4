"""Joining facts to dimension tables whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped whole to every executor.  Registry rows
# are short text, so this bound keeps a broadcast near 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000


def sized_for_broadcast(dimension: DataFrame, n_rows: int | None = None,
                        row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dimension`` for broadcast when it has at most ``row_limit`` rows.

    ``n_rows`` may be an upper bound known more cheaply than the count, such as
    the row count of the raw table the dimension was loaded from.  Larger
    dimensions are returned unmarked, so the join shuffles both sides and
    adaptive execution splits any skewed key.
    """
    if dimension.isStreaming:
        return dimension
    if n_rows is None:
        n_rows = dimension.count()
    return F.broadcast(dimension) if n_rows <= row_limit else dimension
