"""Sending a side of a join to every executor only once it is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few short columns that may be sent to every executor, about 50 MB.
BROADCAST_ROWS = 500_000


def small_or_shuffled(rows: DataFrame, n_rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, marked to be broadcast if their counted number allows it, else left to a shuffled join."""
    return F.broadcast(rows) if n_rows <= limit else rows
