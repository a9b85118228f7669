"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Every row belongs to one group of rows and every anchor to one group of anchors; both are dealt
out by a hash, so that groups are of about equal size.  A task gets one group of each and
multiplies them as a tile, so all anchors meet all rows without one task or the driver holding
either.  Tiles are whole numbers of 64 bits, multiplied by Strassen's recursion, which is exact.

1. Each tile gives the best rows of an anchor's own label, and a window merges the tiles' lists.
2. With these positives known, each tile gives the best rows of other labels whose scores lie in
   the window below each positive; they are merged in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.operators.grouping import top_n_per_group
from cartera.sources.workspace import shared_dir

#: Positives of an anchor, and negatives of each positive.
POSITIVES, NEGATIVES = 5, 5
#: Least score of a negative, in hundredths of the positive's.
NEAR = 80
#: Anchors and rows of a tile, about.
TILE_ANCHORS, TILE_ROWS = 2048, 4096
#: Units that a component of 1 is cut into.
UNITS = 256
#: A side of a tile that is multiplied without further recursion.
LEAF = 32

_NONE = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers by Strassen's seven products; odd sides get a line of zeros."""
    (m, k), n = a.shape, len(b)
    if min(m, k, n) <= LEAF:
        return a @ b.T
    if m % 2 or k % 2 or n % 2:
        return product(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, n % 2), (0, k % 2))))[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    # b holds its columns as rows, so its upper right quarter stands lower left.
    b11, b21, b12, b22 = b[:n, :k], b[:n, k:], b[n:, :k], b[n:, k:]
    p1, p2 = product(a11 + a22, b11 + b22), product(a21 + a22, b11)
    p3, p4 = product(a11, b12 - b22), product(a22, b21 - b11)
    p5, p6, p7 = product(a11 + a12, b22), product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    out = np.empty((2 * m, 2 * n), np.int64)
    out[:m, :n], out[:m, n:] = p1 + p4 - p5 + p7, p3 + p5
    out[m:, :n], out[m:, n:] = p2 + p4, p1 - p2 + p3 + p6
    return out


def best(scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the ``top`` largest scores of each line, of equal ones the first; ``_NONE`` is no score."""
    top = min(top, scores.shape[1])
    least = np.partition(scores, -top, axis=1)[:, -top]
    line, column = np.nonzero((scores >= least[:, None]) & (scores > _NONE))
    order = np.lexsort([column, -scores[line, column], line])
    line, column = line[order], column[order]
    first = np.arange(len(line)) - np.searchsorted(line, line) < top
    return line[first], column[first]


def comparable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the rows that can be compared, one for each ``vec_id``.

    Left out are rows with a NULL id, label or vector, and those with a component that is NULL or no
    finite number.  Of several rows with an id, that with the smallest label and then vector counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("row"))
    return one.select("vec_id", "row.*")


@dataclass
class Rows:
    """Rows of a tile in order of their ids."""

    ids: np.ndarray
    labels: np.ndarray
    units: np.ndarray  #: one line of whole numbers for each row; shorter vectors end in zeros

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Rows:
        vectors = table["embedding"].combine_chunks()
        sizes = np.diff(vectors.offsets.to_numpy())
        # Scores stay below 2**56, so that they can be multiplied by a hundred.
        most = np.repeat(np.floor(np.sqrt(2.0**56 / np.maximum(sizes, 1))), sizes)
        units = np.zeros((len(vectors), width), np.int64)
        units[np.arange(width) < sizes[:, None]] = np.clip(np.floor(UNITS * vectors.flatten().to_numpy().astype(float)), -most, most)
        return cls(table["vec_id"].to_numpy(), table["label"].to_numpy(), units)


def _tiles(anchors: DataFrame, rows: DataFrame, make: Callable[[pa.Table, Rows, Rows], Iterator[list[np.ndarray]]],
           columns: list[str]) -> DataFrame:
    """What ``make`` finds in every group of ``anchors`` with every group of ``rows``; all columns are whole numbers."""
    groups = {"anchor_group": -(-anchors.count() // TILE_ANCHORS) or 1, "row_group": -(-rows.count() // TILE_ROWS) or 1}

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(groups[other] - 1)))
        fresh = frame.select(*[F.col(c).alias(c) for c in frame.columns])  # both sides may come from one table
        return fresh.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(groups[own])).cast("int")).withColumn(other, every)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] * len(columns)]
        if len(left) and len(right):
            left, right = left.sort_by("vec_id"), right.sort_by("vec_id")
            width = max(pc.max(pc.list_value_length(t["embedding"])).as_py() for t in (left, right))
            found += make(left, Rows.of(left, width), Rows.of(right, width))
        return pa.table(dict(zip(columns, map(np.concatenate, zip(*found)))))

    left = dealt(anchors, "anchor_group", "row_group").groupBy(*groups)
    right = dealt(rows, "row_group", "anchor_group").groupBy(*groups)
    return left.cogroup(right).applyInArrow(run, ", ".join(f"{c} long" for c in columns))


def _same_label(_: pa.Table, anchors: Rows, rows: Rows) -> Iterator[list[np.ndarray]]:
    for label in np.unique(anchors.labels):
        own, kind = np.flatnonzero(anchors.labels == label), np.flatnonzero(rows.labels == label)
        if len(kind):
            scores = product(anchors.units[own], rows.units[kind])
            scores[anchors.ids[own][:, None] == rows.ids[kind]] = _NONE
            line, column = best(scores, POSITIVES)
            yield [anchors.ids[own[line]], rows.ids[kind[column]], scores[line, column]]


def _other_labels(table: pa.Table, anchors: Rows, rows: Rows) -> Iterator[list[np.ndarray]]:
    scores = product(anchors.units, rows.units)
    scores[anchors.labels[:, None] == rows.labels] = _NONE
    positives = table["positives"].to_pylist()
    for k in range(POSITIVES):
        own = np.array([i for i, p in enumerate(positives) if len(p) > k], np.int64)
        if len(own):
            ids, top = (np.array([positives[i][k][x] for i in own], np.int64) for x in ("positive_id", "positive_score"))
            near = scores[own]
            near[(near > top[:, None]) | (near < -(-NEAR * top // 100)[:, None])] = _NONE
            line, column = best(near, NEGATIVES)
            yield [anchors.ids[own[line]], ids[line], top[line], rows.ids[column], near[line, column]]


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Negatives of the rows of ``vectors`` (``vec_id``, ``label``, ``embedding``) for which ``is_anchor`` holds.

    A score is the product of two vectors in whole units; higher ones come first, equal ones by id.  An
    anchor's positives are its best other rows of the same label.  For each of them, the best rows
    of other labels that score :data:`NEAR` to 100 hundredths of it are returned: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    :func:`comparable` tells which rows count.  Other columns are ignored; without anchors, positives or
    rows in the window there are no results.
    """
    shared_dir(vectors.sparkSession)
    rows = comparable(vectors.select("vec_id", "label", "embedding")).checkpoint()
    anchors = rows.where(is_anchor)
    found = _tiles(anchors, rows, _same_label, ["anchor_id", "positive_id", "positive_score"])
    positives = top_n_per_group(found, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], POSITIVES)
    listed = positives.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")).checkpoint()
    known = anchors.join(listed, anchors["vec_id"] == listed["anchor_id"]).drop("anchor_id")
    columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    near = _tiles(known, rows, _other_labels, columns)
    mined = top_n_per_group(near, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], NEGATIVES)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
