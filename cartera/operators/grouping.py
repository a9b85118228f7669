"""Grouping and ranking operators used by the reports.

Text keys are grouped by their folded form and labelled with their smallest
original spelling.  ``min`` over strings cannot use Spark's hash aggregate (it
falls back to a sort aggregate), so :func:`sum_by_folded` first hash-aggregates
by the raw spellings -- with map-side partial aggregation, so one hot key is
pre-aggregated in every task -- and only then merges the much smaller result
by folded key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartera.functions.text import fold


def folded_key(name: str) -> str:
    """Name of the folded-key column :func:`sum_by_folded` adds for a text column."""
    return f"_folded_{name}"


def sum_by_folded(
    df: DataFrame,
    text_keys: Sequence[str],
    measures: dict[str, Column],
    keys: Sequence[str | Column] = (),
) -> DataFrame:
    """Additive measures per folded text keys (and plain ``keys``).

    ``measures`` maps output names to additive aggregates (sums, counts).  The
    result holds ``keys``, one label per text key (smallest spelling), the
    folded keys as ``_folded_<name>`` and the measures with their own types.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    partial = df.groupBy(*key_cols, *text_keys).agg(*[m.alias(n) for n, m in measures.items()])
    types = dict(partial.dtypes)
    plain = [c for c in partial.columns if c not in text_keys and c not in measures]
    return partial.groupBy(*plain, *[fold(t).alias(folded_key(t)) for t in text_keys]).agg(
        *[F.min(t).alias(t) for t in text_keys],
        *[F.sum(n).cast(types[n]).alias(n) for n in measures],
    )


def folded_labels(df: DataFrame, text_key: str, keys: Sequence[str] = ()) -> DataFrame:
    """Smallest original spelling per folded ``text_key`` (and plain ``keys``).

    Distinct spellings are found by hash aggregation first; only they reach
    the string ``min``, so the sort aggregate works on a handful of rows per
    key instead of every input row.
    """
    spellings = df.select(*keys, text_key).distinct()
    return spellings.groupBy(*keys, fold(text_key).alias(folded_key(text_key))).agg(F.min(text_key).alias(text_key))


def join_labels(measures: DataFrame, labels: DataFrame, text_key: str, keys: Sequence[str] = ()) -> DataFrame:
    """Attach :func:`folded_labels` to measures keyed by the same folded key (NULL matches NULL)."""
    fk = folded_key(text_key)
    renamed = labels.select(*[F.col(k).alias(f"_l_{k}") for k in keys], F.col(fk).alias("_l_fk"), text_key)
    cond = measures[fk].eqNullSafe(renamed["_l_fk"])
    for k in keys:
        cond = cond & measures[k].eqNullSafe(renamed[f"_l_{k}"])
    joined = measures.join(renamed, cond, "left")
    return joined.drop("_l_fk", *[f"_l_{k}" for k in keys])


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows numbered 1.. within each partition by ``order_by``; keep ``rank <= n``.

    Written as ``<= n`` so Catalyst plans a ``WindowGroupLimit`` that drops
    rows before the window's shuffle.  Use it on aggregated rows.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def number_in_partition(df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[Column],
                        rank_col: str = "rank") -> DataFrame:
    """Number every row 1.. within its partition, in a stated order."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w))
