"""Joining whole texts to narrow lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.sources.workspace import shared_dir

#: Rows of a few numbers each that may be sent to every executor, about 30 MB.
BROADCAST_ROWS = 1_000_000


def counted(rows: DataFrame) -> DataFrame:
    """``rows``, stored and counted: sent to every executor if there are few, else left to a shuffled join."""
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
