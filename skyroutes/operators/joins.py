"""Join helpers."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables with at most this many rows are shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking it is small.

    Above the limit the frame is returned unmarked and Spark plans a shuffle
    join (with adaptive execution still free to pick a broadcast at run time).
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


class SizeBound:
    """One row-count check of a table, reused for every frame derived from it.

    A filter, projection, distinct or aggregate of a table has at most as many
    rows as the table, so once the table passed the check such frames may be
    broadcast without a check of their own.  The check runs on first use.
    """

    def __init__(self, table: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT):
        self.table = table
        self.max_rows = max_rows

    @cached_property
    def small(self) -> bool:
        return is_small(self.table, self.max_rows)

    def broadcast(self, derived: DataFrame) -> DataFrame:
        """``derived`` (rows of the checked table only) marked for broadcast when the table is small."""
        return F.broadcast(derived) if self.small else derived
