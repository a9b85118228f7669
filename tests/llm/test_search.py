"""Ranked search: against scoring every document with every query, in plain integers."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from cartera.llm import search as ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs: list[tuple], items: list[tuple], top: int = 50) -> list[tuple]:
    counted = [(i, Counter(terms_of(text))) for i, text in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms_of(text))
    rows = []
    for item, terms in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in terms if df[t]}
        scores = []
        for doc_id, c, n in counted:
            m = 50 + 50 * n * n_docs // n_terms
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items() if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


def found(spark, folder: str) -> list[tuple]:
    return sorted(tuple(r) for r in ranked.benchmark_documents(spark, folder).collect())


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_equals_scoring_every_document(spark, data_root, name):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{data_root}/{name}/{t}.parquet").select(i, "text").collect()]
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert found(spark, f"{data_root}/{name}") == plain_search(docs, items)


def test_many_segments_ties_and_odd_rows(spark, scratch, monkeypatch):
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(300)] + ["Ñu", "the", "the", "THE"])
    texts = [" ".join(rng.choice(words, size, p=None)) for size in rng.integers(1, 60, 900)]
    docs = list(enumerate(texts)) + [(2000 + i, texts[7]) for i in range(300)] + [(5000, None), (5001, ""), (5002, "!?"), (5003, "the " * 70_000)]
    items = [(1, "the w1 w2 w3 w4 w5"), (2, texts[7]), (3, None), (4, "absent"), (5, " ".join(words)), (1, "w6"), (6, "w9 w9 the")]
    spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(2).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert found(spark, scratch) == plain_search(docs, items)
    index = ranked.build_index(spark.read.parquet(f"{scratch}/documents.parquet"))
    monkeypatch.setattr(ranked, "QUERY_TERMS", 100)
    again = ranked.search(index, spark.createDataFrame(items, "item_id long, text string"), top=3)
    assert sorted(tuple(r) for r in again.collect()) == plain_search(docs, items, top=3)


def test_segments_in_turn_keep_the_best():
    """Later segments must beat what earlier ones of the task found."""
    rng = np.random.default_rng(8)
    query = ranked.Query(np.arange(1, 9, dtype=np.uint64), np.array([900, 5, 70, 1, 300, 8000, 2, 40]), 10)
    plain = []
    for part in range(6):
        lengths = rng.integers(1, 40, 700)
        codes = rng.zipf(1.3, lengths.sum()).astype(np.uint64)
        ids = rng.permutation(700) + 700 * part
        row = ranked.pack_segment(ids, lengths, codes)
        ranked.Segment(row, 4200, 84_000).search(query)
        for doc_id, length, own in zip(ids.tolist(), lengths.tolist(), np.split(codes, np.cumsum(lengths)[:-1])):
            m, tf = 50 + 50 * length * 4200 // 84_000, Counter(own.tolist())
            score = sum(w * (10**9 * tf[t] // (1000 * tf[t] + 20 * m)) for t, w in zip(query.terms.tolist(), query.weights.tolist()) if tf[t])
            plain.append((-score, doc_id))
    assert list(zip((-query.scores).tolist(), query.ids.tolist())) == sorted(plain)[:10]


def test_no_documents_and_no_items(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked.search(ranked.build_index(docs), items).count() == 0
    assert ranked.search(ranked.build_index(spark.createDataFrame([(1, "a")], docs.schema)), items.limit(0)).count() == 0
