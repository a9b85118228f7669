"""Connected components of large graphs, as Spark jobs.

Two steps take turns until nothing changes.  Both look at each node, its neighbours and the
smallest ID among them:

* the large step links the neighbours above the node to that smallest ID;
* the small step links the neighbours below the node, and the node itself, to it.

Links only ever move towards smaller IDs of the same component, and a chain of any length
and order shrinks by a large factor each time, so a few rounds are enough and none is
imposed.  At the end every ID is linked to the smallest ID of its component.

A node with a third of all links is no obstacle: minima are aggregated before they are
shuffled, and adaptive execution splits its partition in the joins.  Links are checkpointed
into the session's shared folder after each round, so that lost executors cost one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.sources.workspace import shared_dir


def _large_step(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_step(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows ``(id, label)``: each ID that ``links`` names in columns ``a`` and ``b``, with its component's smallest ID.

    Links with a NULL end are left out; an ID linked to itself is a component of its own.
    """
    shared_dir(links.sparkSession)
    ends = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    ends = ends.where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct().checkpoint()
    now, before = ends.where("high <> low"), None
    while True:
        now = _small_step(_large_step(now)).select("high", "low").checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    own = ends.select(F.explode(F.array("high", "low")).alias("id")).distinct()
    return own.join(now.toDF("id", "label"), "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def connected_components(edges: DataFrame, id_col: str = "id", key_col: str = "key") -> DataFrame:
    """Rows ``(id, label)``: each ID of ``edges`` with the smallest ID that a chain of shared keys links it to."""
    rows = edges.select(F.col(id_col).alias("id"), F.col(key_col).alias("key"))
    first = rows.groupBy("key").agg(F.min("id").alias("first"))
    return link_components(rows.join(first, "key"), "id", "first")
