"""Size checks that decide whether a side of a join may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a metadata side may have and still be broadcast to every task. A
# station row is about 200 bytes, so this bound keeps a broadcast near 100 MB.
BROADCAST_ROW_LIMIT = 500_000
# Rows aimed for in each task of a step that sorts its rows several times.
ROWS_PER_TASK = 500_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when the DataFrame has at most ``rows`` rows; every partition counts its own."""
    return df.count() <= rows


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The DataFrame with a broadcast hint when it is proven to hold at most ``rows`` rows.

    Larger inputs are returned as they are, so the planner shuffles both
    sides and adaptive execution may split skewed partitions.
    """
    return F.broadcast(df) if has_at_most(df, rows) else df


def tasks_for(df: DataFrame) -> int:
    """How many tasks keep the share of each small, however many rows there are."""
    return 1 + df.count() // ROWS_PER_TASK
