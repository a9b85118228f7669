"""Find benchmark passages in documents by a prefix-filtered set join.

Every run of :data:`WINDOW` words of a benchmark item is a window; a shorter item is one window.
A document leaks a window if it has the same words in a row.

1. A window's words are ordered by rarity in the documents, where a first pass counts them.  All of
   them must occur in a leaking document, so the rarest alone is the necessary prefix: documents are
   joined to windows on that word.
2. The word's places in document and window say where the window would have to stand; it must
   fit between the document's ends.
3. Only there the words are compared, all of them.

Documents are never shuffled for the join: the windows of a benchmark are sent to
them in blocks of at most :data:`BLOCK_WINDOWS`.  Everything is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartera.llm.joins import counted
from cartera.sources.tables import table_path
from cartera.sources.workspace import shared_dir

WINDOW = 10
#: Windows that are broadcast at once, about 30 MB; a larger benchmark takes several passes.
BLOCK_WINDOWS = 100_000
#: Whatever is no digit, lower-case letter or character beyond ASCII parts words.
_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str | Column) -> Column:
    """Words of a text, A-Z in lower case; none for NULL."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), _SEPARATOR), "")


def benchmark_windows(items: DataFrame, counts: DataFrame) -> DataFrame:
    """Distinct windows of benchmark ``items`` (``item_id``, ``text``).

    ``window``: its words; ``items``: ids of the items that have it, as text; ``word``: its rarest word by
    ``counts`` (``word``, ``n``), of equally rare ones the longest; ``place``: where that word stands.
    Windows with a word that is not counted are left out.  Items without a word have no window, and
    items without an id count as one with an empty id.
    """
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words_of("text").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - WINDOW + 1))
    windows = (
        words.where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, WINDOW))).alias("window"))
        .groupBy("window").agg(F.collect_set("item_id").alias("items"))
    )
    rarest = F.min_by(F.struct("word", "place"), F.struct("n", -F.length("word"), "word", "place"))
    return (
        windows.select("window", "items", F.posexplode("window").alias("place", "word")).join(counts, "word")
        .groupBy("window").agg(rarest.alias("rarest"), F.first("items").alias("items"), F.count("*").alias("known"))
        .where(F.col("known") == F.size("window")).select("window", "items", "rarest.*")
    )


def _search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of :func:`find_leaks`, and for each row of ``docs`` one without ``start`` that has ``n_words``; stored."""
    shared_dir(docs.sparkSession)
    asked = counted(items.select(F.explode(words_of("text")).alias("word")).distinct())
    counts = docs.select(F.explode(words_of("text")).alias("word")).join(asked, "word").groupBy("word").agg(F.count("*").alias("n"))
    windows = benchmark_windows(items, counts).withColumn("length", F.size("window")).checkpoint()
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of("text").alias("words"))
    # A NULL stands before the first word, so that each document keeps a row that matches no window.
    marked = F.concat(F.array(F.lit(None).cast("string")), F.col("words"))
    placed = words.select("*", F.posexplode(marked).alias("after", "word"))
    start = F.col("after") - 1 - F.col("place")
    fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
    same = F.when(fits, F.slice("words", start + 1, F.col("length")) == F.col("window"))
    parts = [
        placed.join(F.broadcast(windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)), "word", "inner" if block else "left")
        .where(same | F.col("word").isNull())
        .select("doc_id", "text_hash", start.alias("start"), (start + F.col("length")).alias("end"), "items", F.size("words").alias("n_words"))
        for block in range(blocks)
    ]
    return reduce(DataFrame.unionByName, parts).checkpoint()


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every occurrence of a benchmark window in ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``doc_id`` and ``text_hash`` (the text's xxhash64) name the document, so that rows which share an id
    but not a text stay apart; ``start`` and ``end`` (exclusive) count words from 0; ``items`` are the
    ids of the items.  Repeated rows give repeated occurrences.
    """
    return _search(docs, items).where("start IS NOT NULL").drop("n_words")


def leaking_documents(leaks: DataFrame) -> DataFrame:
    """One row per document of :func:`find_leaks`: ``n_hit``, words inside any occurrence, and sorted ``items``."""
    key = ["doc_id", "text_hash"]
    places = leaks.groupBy(*key, "start", "end").agg(F.first("items").alias("items"))
    before = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("start"), F.coalesce(F.max("end").over(before), F.lit(0)))
    fresh = places.withColumn("fresh", F.greatest(F.col("end") - covered, F.lit(0)))
    return fresh.groupBy(*key).agg(
        F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that leak no benchmark window, with all their columns."""
    leaking = find_leaks(docs, items).select(F.col("doc_id").alias("leaking_id"), "text_hash").distinct()
    leaking = counted(leaking)
    same = docs["doc_id"].eqNullSafe(leaking["leaking_id"]) & (F.xxhash64(docs["text"]) == leaking["text_hash"])
    return docs.join(leaking, same, "left_anti")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items in every document."""
    found = _search(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
    leaking = leaking_documents(found.where("start IS NOT NULL"))
    rows = found.where("start IS NULL").select("doc_id", "text_hash", F.col("n_words").cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("leaking_id")) & (F.col("text_hash") == F.col("leaking_hash"))
    found = rows.join(leaking.withColumnsRenamed({"doc_id": "leaking_id", "text_hash": "leaking_hash"}), same, "left")
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )
