"""Loading a folder of delivered delimited files.

The folder holds one sub-folder per feed, ``feed=loans`` and so on, with the files as they were
delivered.  Executors read them in splits, so files may be of any size; only a line feed ends a
line and bytes are kept until the feed's charset is known.

A line's number needs the lines before it.  Rows of a split are numbered as they are read.  A first pass
counts the lines of each split, and the counts, a few numbers for each split, are sent to the tasks that
read the lines, so no line is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartera.operators.joins import small_or_shuffled
from cartera.sources.landing import line_text, split_fields, unescape
from cartera.sources.schemas import FEEDS
from cartera.sources.workspace import shared_dir


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``feed``, ``file_name``, ``line_no`` from 1 and ``line`` (bytes without the line feed) of every line."""
    read = spark.read.schema("value string, feed string").option("lineSep", "\n").text(folder)
    split = [F.col("feed"), F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("split")]
    rows = read.select(*split, F.monotonically_increasing_id().alias("row"), F.col("value").cast("binary").alias("line"))
    key = ["feed", "file_name", "split"]
    shared_dir(spark)
    sizes = rows.groupBy(*key).agg(F.min("row").alias("first"), F.count("*").alias("n")).checkpoint()
    earlier = Window.partitionBy("feed", "file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    line_no = F.col("before") + F.col("row") - F.col("first") + 1
    return rows.join(small_or_shuffled(sizes, sizes.count()), key).select("feed", "file_name", line_no.alias("line_no"), "line")


def _fields(text: Column, separator: str) -> Column:
    return F.transform(split_fields(text, separator), lambda raw: unescape(raw, separator))


def load_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``feed``, ``file_name``, ``line_no`` and ``fields`` of every line but the headers.

    Each feed's declared charset and separator apply.  Fields are text of any length; an escaped
    separator or backslash is data, ``\\N`` is NULL and a blank line has one empty field.
    """
    lines = read_lines(spark, folder).where("line_no > 1")
    text = fields = None
    for feed, spec in FEEDS.items():
        own = F.col("feed") == feed
        decoded = line_text(F.col("line"), spec.charset)
        text = F.when(own, decoded) if text is None else text.when(own, decoded)
    lines = lines.select("feed", "file_name", "line_no", text.alias("text"))
    for feed, spec in FEEDS.items():
        own = F.col("feed") == feed
        parts = _fields(F.col("text"), spec.separator)
        fields = F.when(own, parts) if fields is None else fields.when(own, parts)
    return lines.select("feed", "file_name", "line_no", fields.alias("fields"))
