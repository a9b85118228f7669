"""Table-change and set operators, as pure DataFrame functions.

The portfolio is rebuilt rather than mutated: adding a column returns a new
DataFrame with the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_null_column(df: DataFrame, name: str, dtype: T.DataType | str) -> DataFrame:
    """Add a typed column that is NULL in every row."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def add_default_column(df: DataFrame, name: str, dtype: T.DataType | str, default) -> DataFrame:
    """Add a typed column holding ``default`` in every row."""
    return df.withColumn(name, F.lit(default).cast(dtype))


def union_all_header(header: Sequence[str], df: DataFrame) -> DataFrame:
    """A literal header row followed by ``df``'s rows, every column cast to text.

    Union is by position and keeps duplicates.  The header is a partition of its own before all others, so
    it is the first row read and stands in the first file written; nothing is sorted or shuffled.
    """
    if len(header) != len(df.columns):
        raise ValueError("header and data must have the same number of columns")
    names = list(df.columns)
    head = df.sparkSession.range(0, 1, 1, 1).select(*[F.lit(h).alias(n) for h, n in zip(header, names)])
    return head.unionByName(df.select(*[F.col(n).cast("string").alias(n) for n in names]))


def side_by_side(spark, columns: dict[str, DataFrame]) -> DataFrame:
    """One row holding uncorrelated one-value queries as columns (scalar subqueries)."""
    return spark.range(1).select(*[df.scalar().alias(name) for name, df in columns.items()])
