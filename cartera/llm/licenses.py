"""Find license names and license texts in documents by diagonal voting.

1. Every run of :data:`GRAM` words of a document is hashed and joined to the places of the
   templates that have the same run.  A template of fewer words is one run.
2. Each match votes for a diagonal: where in the document the template would start.  Words
   that are missing or added move the rest of a text to a neighbouring diagonal, so diagonals
   at most :data:`DRIFT` apart are merged into one span.
3. A span is a license if enough of the template's runs stand in it, close together.

Documents are read and split once.  Templates are part of the program, so they are sent to
every executor.  Everything is DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartera.llm.leaks import words_of
from cartera.llm.license_texts import NAMES, TEXTS
from cartera.sources.tables import table_path

#: Words of a run.
GRAM = 4
#: Words by which parts of one license text may be out of place.
DRIFT = 8
#: Share of a template's runs that a span must have.
SHARE = 0.6
#: A span takes at most this many times the words of its template.
STRETCH = 1.5

_DOC = ["doc_id", "text_hash"]
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def template_runs(spark: SparkSession, templates: tuple[tuple[str, str], ...]) -> DataFrame:
    """Each run of the templates (label, text): ``run`` (its words), ``place`` of its first word, ``runs`` of its template."""
    rows = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, text in templates])
    words = spark.range(1).select(F.posexplode(rows).alias("template", "t")).select("template", "t.label", words_of("t.text").alias("words"))
    last = F.greatest(F.lit(0), F.size("words") - GRAM)
    placed = words.where(F.size("words") > 0).select("*", F.explode(F.sequence(F.lit(0), last)).alias("place"))
    run = F.slice("words", F.col("place") + 1, GRAM)
    return placed.select("template", "label", "place", run.alias("run"), (last + 1).alias("runs"), F.size("words").alias("length"))


def run_hash(words: Column, place: Column, width: int) -> Column:
    """Hash of ``width`` words from ``place`` (from 0) on."""
    return F.xxhash64(*[F.get(words, place + k) for k in range(width)])


def license_spans(docs: DataFrame, templates: tuple[tuple[str, str], ...] = NAMES + TEXTS) -> DataFrame:
    """Spans of ``docs`` (``doc_id``, ``text``) that look like a template, and a row without ``template`` for each document.

    ``doc_id`` and ``text_hash`` name the document; ``copies`` of the row without template counts equal rows.
    ``start`` and ``end`` (exclusive) count words from 0, ``share`` is the part of the template's runs
    found, and ``found`` tells whether that makes it a license.  NULL and empty texts have no words,
    other columns are ignored, and an empty table gives no rows.
    """
    runs = template_runs(docs.sparkSession, templates)
    widths = sorted({min(GRAM, len(re.findall(_WORD, text))) for _, text in templates} - {0})
    keyed = runs.withColumn("key", F.coalesce(*[F.when(F.size("run") == w, run_hash(F.col("run"), F.lit(0), w)) for w in widths]))
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of("text").alias("words"))
    # A NULL stands before the first word, so that each document keeps one row that matches nothing.
    marked = F.concat(F.array(F.lit(None).cast("string")), F.col("words"))
    placed = words.select("*", F.posexplode(marked).alias("after", "word")).withColumn("at", F.col("after") - 1)
    hashes = F.array(*[F.when(F.col("word").isNotNull(), run_hash(F.col("words"), F.col("at"), w)) for w in widths])
    looked_up = placed.select("*", F.posexplode(hashes).alias("width", "key"))
    same = F.slice("words", F.greatest(F.col("after"), F.lit(1)), F.size("run")) == F.col("run")
    hits = (
        looked_up.join(F.broadcast(keyed), "key", "left").where(same | (F.col("word").isNull() & (F.col("width") == 0)))
        .groupBy(*_DOC, "template", "label", "runs", "length", (F.col("at") - F.col("place")).alias("diagonal"), "place")
        .agg(F.count("*").alias("copies"), F.max(F.size("words")).alias("n_words"))
    )
    along = Window.partitionBy(*_DOC, "template").orderBy("diagonal")
    drift = F.when(F.col("runs") > 1, DRIFT).otherwise(0)
    fresh = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > drift, F.lit(True))
    spans = (
        hits.withColumn("fresh", fresh.cast("int")).withColumn("span", F.sum("fresh").over(along))
        .groupBy(*_DOC, "template", "label", "runs", "length", "span")
        .agg(
            F.count_distinct("place").alias("n_runs"), F.min(F.col("diagonal") + F.col("place")).alias("start"),
            F.max(F.col("diagonal") + F.col("place") + F.least("length", F.lit(GRAM))).alias("end"),
            F.max("copies").alias("copies"), F.max("n_words").alias("n_words"),
        )
    )
    share = F.col("n_runs") / F.col("runs")
    close = F.col("end") - F.col("start") <= STRETCH * F.col("length")
    return spans.select(*_DOC, "template", "label", "start", "end", "copies", "n_words", share.alias("share"), ((share >= SHARE) & close).alias("found"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and labels of every document.

    ``n_base`` counts the places of license names, ``base_labels`` are their labels, and ``labels`` also has
    those of license texts.  ``score`` is the largest part of any template found.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    named = F.col("found") & (F.col("template") < len(NAMES))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    found = license_spans(docs).groupBy(*_DOC).agg(
        F.max("n_words").cast("long").alias("n_words"), F.count_if(named).alias("n_base"),
        F.min(F.when(named, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(named, F.col("label"))).alias("base_labels"), joined(F.when(F.col("found"), F.col("label"))).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.max(F.when(F.col("template").isNull(), F.col("copies"))).alias("copies"),
    )
    rows = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
