"""Person clusters against a union-find over the same links."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from cartera.functions.text import fold_text
from cartera.operators import components
from cartera.operators.components import connected_components
from cartera.plans.clusters import NAME_COLUMNS, person_clusters
from cartera.sources.tables import read_table


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_name = {}
    for r in rows:
        if r["client_id"] is None:
            continue
        parent.setdefault(r["client_id"], r["client_id"])
        key = tuple(fold_text(r[c]) for c in NAME_COLUMNS)
        if key in by_name:
            union(by_name[key], r["client_id"])
        else:
            by_name[key] = r["client_id"]
    labels = {i: find(i) for i in parent}
    sizes = {}
    for lab in labels.values():
        sizes[lab] = sizes.get(lab, 0) + 1
    return {i: (lab, sizes[lab]) for i, lab in labels.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_person_clusters_match_union_find(spark, data_root, folder):
    rows = pq.read_table(f"{data_root}/{folder}/persons.parquet").to_pylist()
    expected = union_find_clusters(rows)
    got = {r["client_id"]: (r["cluster_id"], r["cluster_size"]) for r in
           person_clusters(read_table(spark, f"{data_root}/{folder}", "persons")).collect()}
    assert got == expected


def test_long_chain_converges(spark):
    # A chain 1-a-2-b-3-...: each ID shares one key with the next.
    n = 40
    edges = [(i, f"k{i}") for i in range(1, n + 1)] + [(i + 1, f"k{i}") for i in range(1, n)]
    df = spark.createDataFrame(edges, "id long, key string")
    labels = {r["id"]: r["label"] for r in connected_components(df).collect()}
    assert labels == {i: 1 for i in range(1, n + 1)}


def test_null_names_link_and_null_ids_are_skipped(spark):
    rows = [
        (1, None, None, "A", None, "X"),
        (2, None, None, "a", None, "x"),
        (3, "", None, "A", None, "X"),
        (None, None, None, "A", None, "X"),
        (3, "Z", None, "Z", None, "Z"),
    ]
    df = spark.createDataFrame(
        rows, "client_id int, first_name string, middle_name string, paternal_surname string, "
        "maternal_surname string, city string"
    )
    got = {r["client_id"]: (r["cluster_id"], r["cluster_size"]) for r in person_clusters(df).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 1)}


@pytest.mark.parametrize("order", ["descending", "random"])
def test_long_chains_converge_in_any_order(spark, order):
    ids = list(range(1, 300))
    random.Random(5).shuffle(ids) if order == "random" else ids.reverse()
    chain = [0, *ids]
    links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(900, 900), (None, 3)], "a long, b long")
    found = {r.id: r.label for r in components.link_components(links).collect()}
    assert found == dict.fromkeys(range(300), 0) | {900: 900}
