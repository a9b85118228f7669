"""Person clusters: register rows that likely describe the same person.

Two register rows are linked when they share a non-NULL ID, or when their
folded first name, middle name, both surnames and city are all equal (NULL
equal to NULL).  Clusters are the connected groups under these links, found
with :func:`cartera.operators.components.connected_components` over the
graph of IDs and folded full-name keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.functions.text import fold
from cartera.operators.components import connected_components

NAME_COLUMNS = ["first_name", "middle_name", "paternal_surname", "maternal_surname", "city"]


def name_key(columns=NAME_COLUMNS):
    """One text key for the folded name and city; NULL fields stay distinguishable from empty text."""
    return F.to_json(F.struct(*[fold(c).alias(c) for c in columns]))


def person_clusters(persons: DataFrame) -> DataFrame:
    """Per distinct non-NULL ID: its cluster (smallest ID) and the cluster's size in IDs."""
    edges = persons.where(F.col("client_id").isNotNull()).select(
        F.col("client_id").cast("long").alias("id"), name_key().alias("key")
    )
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").cast("int").alias("client_id"),
        F.col("label").cast("int").alias("cluster_id"),
        "cluster_size",
    )
