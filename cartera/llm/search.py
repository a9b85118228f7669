"""Ranked search over whole texts with Block-Max MaxScore.

**Index.** Tasks turn their documents into segments without a shuffle.  A segment numbers its
documents by length and has, for each term, the documents with it in blocks of :data:`BLOCK`.
A block is packed into as few bytes as its largest value needs; beside it stand its first
document and its highest frequency, from which a bound on its scores follows.

**Search.** Each task takes its segments in turn and keeps the best documents of every query:

1. Terms are ordered by the bound of their whole list.  Those whose bounds together stay below
   the score to beat are not essential: no document can enter by them alone.
2. Essential lists are added up.
3. The block bounds of the other lists reject documents before any of those blocks is unpacked;
   only blocks that still hold a candidate are.

Shorter documents come first and score higher, so the first part of a segment sets a score that
the rest must beat.  The best documents of all tasks are merged by a window.

A term is a run of digits, letters and characters beyond ASCII, A-Z in lower case.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.words import find_words, text_slices
from cartera.operators.grouping import top_n_per_group
from cartera.sources.sinks import publish_table
from cartera.sources.tables import table_path
from cartera.sources.workspace import run_dir, shared_dir

TOP = 50
#: Postings of a block.
BLOCK = 128
#: Terms, with repeats, after which a task closes a segment; a longer document is a segment of its own.
SEGMENT_TERMS = 1 << 21
#: Terms of queries that are sent to every task at once, about 16 MB; more queries take several passes.
QUERY_TERMS = 1_000_000

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Stands for a missing document id, which sorts first.
_NO_ID = np.iinfo(np.int64).min
_PACKED = {"ids": "<i8", "lengths": "<u4", "terms": "<u8", "df": "<u4", "first": "<u4", "top_tf": "<u4", "width": "<u1"}
_SEGMENT = ", ".join(["n_docs long", "n_terms long", *(f"{name} binary" for name in _PACKED), *(f"data{w} binary" for w in (1, 2, 4, 8))])


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


# --- index ----------------------------------------------------------------------------------------


def pack_segment(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> dict[str, object]:
    """A segment from documents' ids and lengths and the codes of all their terms, one document after the other."""
    order = np.argsort(lengths, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    terms, term = np.unique(codes, return_inverse=True)
    postings, tf = np.unique(term * len(ids) + np.repeat(number, lengths), return_counts=True)
    term, doc = np.divmod(postings, len(ids))
    df = np.bincount(term, minlength=len(terms))
    blocks = np.flatnonzero((np.arange(len(doc)) - _starts(df)[term]) % BLOCK == 0)
    sizes = np.diff(blocks, append=len(doc))
    first, top_tf = doc[blocks], np.maximum.reduceat(tf, blocks)
    values = (doc - np.repeat(first, sizes)) * np.repeat(top_tf + 1, sizes) + tf
    most = np.maximum.reduceat(values, blocks)
    width = np.select([most < 1 << 8, most < 1 << 16, most < 1 << 32], [1, 2, 4], 8)
    arrays = {"ids": ids[order], "lengths": lengths[order], "terms": terms, "df": df, "first": first, "top_tf": top_tf, "width": width}
    packed = {name: array.astype(_PACKED[name]).tobytes() for name, array in arrays.items()}
    data = {f"data{w}": values[np.repeat(width, sizes) == w].astype(f"<u{w}").tobytes() for w in (1, 2, 4, 8)}
    return {"n_docs": len(ids), "n_terms": len(codes), **packed, **data}


def build_index(docs: DataFrame) -> DataFrame:
    """Segments of ``docs`` (``doc_id``, ``text``; other columns are ignored); store them before searching.

    Documents without a term are left out.  Repeated rows stay, each a document of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([pack_segment(*map(np.concatenate, zip(*held)))])

        for batch in text_slices(batches, "text"):
            words = find_words(batch.column("text"), lower=True, between=_BETWEEN)
            some = words.counts > 0
            ids = pc.fill_null(batch.column("doc_id"), _NO_ID).to_numpy(zero_copy_only=False)
            if some.any():
                held.append((ids[some], words.counts[some], words.codes))
                n += len(words.codes)
            if n >= SEGMENT_TERMS:
                yield segment()
                held, n = [], 0
        if held:
            yield segment()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _SEGMENT)


# --- search ---------------------------------------------------------------------------------------


@dataclass
class Query:
    """Terms of one query with their weights, and the best documents so far."""

    terms: np.ndarray
    weights: np.ndarray
    top: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def to_beat(self) -> int:
        """The least score that may still enter; an equal one enters with a smaller id."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort([ids, -scores])[: self.top]
        self.scores, self.ids = scores[best], ids[best]


class Segment:
    """An index segment, with what a corpus of ``n_docs`` documents and ``n_terms`` terms makes of it."""

    def __init__(self, row: dict[str, bytes], n_docs: int, n_terms: int) -> None:
        for name, kind in _PACKED.items():
            setattr(self, name, np.frombuffer(row[name], kind).astype("u8" if name == "terms" else np.int64))
        self.data = {w: np.frombuffer(row[f"data{w}"], f"<u{w}") for w in (1, 2, 4, 8)}
        self.spread = 50 + 50 * self.lengths * n_docs // n_terms
        blocks = -(-self.df // BLOCK)
        self.ends = np.cumsum(blocks)
        self.sizes = np.full(len(self.first), BLOCK)
        self.sizes[self.ends - 1] = self.df - (blocks - 1) * BLOCK
        self.at = np.zeros(len(self.first), np.int64)
        for w in self.data:
            self.at[self.width == w] = _starts(self.sizes[self.width == w])

    def points(self, tf: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """What a frequency in a document is worth, before the term's weight."""
        return 1_000_000_000 * tf // (1000 * tf + 20 * self.spread[doc])

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and frequencies of some blocks."""
        sizes = self.sizes[blocks]
        at = np.arange(sizes.sum()) - np.repeat(_starts(sizes) - self.at[blocks], sizes)
        width, values = np.repeat(self.width[blocks], sizes), np.empty(len(at), np.int64)
        for w in np.unique(self.width[blocks]).tolist():
            values[width == w] = self.data[w][at[width == w]]
        offset, tf = np.divmod(values, np.repeat(self.top_tf[blocks] + 1, sizes))
        return np.repeat(self.first[blocks], sizes) + offset, tf

    def search(self, query: Query) -> None:
        """Offer every document to ``query`` that may enter its best ones."""
        place = np.minimum(np.searchsorted(self.terms, query.terms), len(self.terms) - 1)
        lists = []
        for term, weight in zip(place[here := self.terms[place] == query.terms].tolist(), query.weights[here].tolist()):
            blocks = np.arange(self.ends[term] - -(-self.df[term] // BLOCK), self.ends[term])
            bounds = weight * self.points(self.top_tf[blocks], self.first[blocks])
            lists.append((int(bounds.max()), weight, blocks, bounds))
        lists.sort(key=lambda x: x[0])
        cut = len(self.ids) // 8
        for low, high in ((0, cut), (cut, len(self.ids))):
            if lists and low < high:
                self._search_part(query, lists, low, high)

    def _search_part(self, query: Query, lists: list[tuple[int, int, np.ndarray, np.ndarray]], low: int, high: int) -> None:
        to_beat = query.to_beat
        optional = int(np.searchsorted(np.cumsum([bound for bound, *_ in lists]), to_beat))
        scores = np.zeros(high - low, np.int64)
        for _, weight, blocks, _ in lists[optional:]:
            a, b = np.searchsorted(self.first[blocks], [low, high])
            doc, tf = self.unpack(blocks[max(0, a - 1) : b])
            inside = (doc >= low) & (doc < high)
            scores[doc[inside] - low] += weight * self.points(tf[inside], doc[inside])
        doc = np.flatnonzero(scores) + low
        scores = scores[doc - low]
        # Blocks that may hold the candidates, and their bounds, by list; -1 before a list's first document.
        where = [np.searchsorted(self.first[blocks], doc, side="right") - 1 for _, _, blocks, _ in lists[:optional]]
        bounds = [np.where(at >= 0, bound[at], 0) for at, (*_, bound) in zip(where, lists)]
        rest = np.sum(bounds, axis=0, dtype=np.int64) if optional else np.zeros(len(doc), np.int64)
        left = np.flatnonzero(scores + rest >= to_beat)
        for k in range(optional - 1, -1, -1):
            _, weight, blocks, _ = lists[k]
            needed = np.unique(where[k][left])
            found, tf = self.unpack(blocks[needed[needed >= 0]])
            if len(found):
                at = np.minimum(np.searchsorted(found, doc[left]), len(found) - 1)
                hit = found[at] == doc[left]
                scores[left[hit]] += weight * self.points(tf[at[hit]], doc[left[hit]])
            rest[left] -= bounds[k][left]
            left = left[scores[left] + rest[left] >= to_beat]
        query.offer(scores[left], self.ids[doc[left]])


def query_terms(items: DataFrame) -> DataFrame:
    """Distinct ``item_id`` and ``term`` (its code) of ``items`` (``item_id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = find_words(batch.column("text"), lower=True, between=_BETWEEN)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(words.texts)), pa.array(words.codes.view(np.int64))], ["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", F.col("text").cast("string")).mapInArrow(run, f"item_id {kind}, term long").distinct()


def _weights(index: DataFrame, terms: np.ndarray, n_docs: int) -> np.ndarray:
    """Weight of each of the sorted ``terms`` by the number of documents with it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for known, df in zip(batch.column("terms"), batch.column("df")):
                known, df = np.frombuffer(known.as_buffer(), "<u8"), np.frombuffer(df.as_buffer(), "<u4")
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                total += np.where(known[at] == terms, df[at], 0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "df"])

    df = np.zeros(len(terms), np.int64)
    for row in index.select("terms", "df").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        df[row.term] = row.df
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)


def search(index: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of a stored ``index`` for each of ``items`` (``item_id``, ``text``), best first.

    Columns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.  Equal scores go by ``doc_id``, and scores
    of 0 are left out.  An id on several rows asks for the terms of all of them; an item without a
    term, or with terms that no document has, gives no rows.
    """
    shared_dir(items.sparkSession)
    asked = query_terms(items).checkpoint()
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    passes = max(1, -(-asked.count() // QUERY_TERMS))
    kind = asked.schema["item_id"].dataType.simpleString()
    parts = []
    for number in range(passes):
        block = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).orderBy("item_id").toArrow()
        terms, at = np.unique(block["term"].to_numpy().view(np.uint64), return_inverse=True)
        weights = _weights(index, terms, n_docs)
        encoded = block["item_id"].combine_chunks().dictionary_encode("encode")
        names, items_at = encoded.dictionary, encoded.indices.to_numpy()
        cuts = np.append(np.flatnonzero(np.diff(items_at, prepend=-1)), len(items_at)).tolist()

        def run(batches: Iterator[pa.RecordBatch], at=at, terms=terms, weights=weights, names=names, cuts=cuts) -> Iterator[pa.RecordBatch]:
            queries = [Query(terms[at[a:b]], weights[at[a:b]], top) for a, b in zip(cuts, cuts[1:])]
            for batch in batches:
                for k in range(len(batch)):
                    segment = Segment({name: batch.column(name)[k].as_buffer() for name in batch.schema.names}, n_docs, n_terms)
                    for query in queries:
                        segment.search(query)
            item = np.repeat(np.arange(len(queries)), [len(q.ids) for q in queries])
            ids, scores = (np.concatenate([np.zeros(0, np.int64), *(getattr(q, x) for q in queries)]) for x in ("ids", "scores"))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(item)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["item_id", "doc_id", "score"])

        parts.append(index.select(*_PACKED, "data1", "data2", "data4", "data8").mapInArrow(run, f"item_id {kind}, doc_id long, score long"))
    best = top_n_per_group(reduce(DataFrame.unionByName, parts), ["item_id"], [F.desc("score"), F.asc("doc_id")], top)
    return best.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    path = f"{run_dir(spark, 'search')}/index"
    publish_table(build_index(spark.read.parquet(table_path(data_dir, "documents"))), path)
    return search(spark.read.parquet(path), spark.read.parquet(table_path(data_dir, "benchmark")))
