"""Language identification by compression.

For each language, the words of a sample of labelled texts, the most frequent last, are a
zstandard raw-content dictionary.  A text is in the language whose dictionary makes it smallest.
Long texts are compressed in blocks, each with the dictionary afresh, because a long text soon
serves as its own dictionary and then tells nothing about the language.

The sample holds at most :data:`SAMPLE_TEXTS` texts of each language, those of smallest id hash,
up to :data:`SAMPLE_CHARS` characters of each; it is the only thing that reaches the driver.
Predictions read whole texts in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartera.llm.joins import counted
from cartera.llm.words import map_texts
from cartera.sources.tables import table_path

SAMPLE_TEXTS, SAMPLE_CHARS = 1000, 4096
DICTIONARY_BYTES = 1 << 17
BLOCK_BYTES = 1 << 13
LEVEL = 6
#: Predictions whose best language saves less than this share over the second are not accepted.
MIN_MARGIN = 0.01
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")


def letters(text: str) -> bytes:
    """Lower-case words of letters only, so that case, numbers and symbols say nothing."""
    return " ".join(_WORD.findall(text.lower())).encode()


def fit_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary for each ``lang`` of ``docs`` (``doc_id``, ``text``, ``lang``); rows without text or lang teach nothing."""
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    known = known.select("lang", F.left("text", F.lit(SAMPLE_CHARS)).alias("text"), F.xxhash64("doc_id", "text").alias("hash"))
    # Hashes are even, so twice as many texts as needed lie below this limit; only they are shuffled.
    share = F.least(F.lit(1.0), 2.0 * SAMPLE_TEXTS / F.count("*"))
    limits = counted(known.groupBy("lang").agg((share * 2.0**64 - 2.0**63).alias("limit")))
    order = Window.partitionBy("lang").orderBy("hash", "text")
    rows = known.join(limits, "lang").where(F.col("hash") <= F.col("limit"))
    rows = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_TEXTS).select("lang", "text")
    counts: dict[str, Counter] = defaultdict(Counter)
    for row in rows.toLocalIterator():
        counts[row.lang].update(set(letters(row.text).split()))
    ranked = {lang: sorted(words, key=lambda w: (words[w], w)) for lang, words in sorted(counts.items())}
    return {lang: b" ".join(words)[-DICTIONARY_BYTES:] for lang, words in ranked.items() if words}


class Classifier:
    """Compressors with one dictionary each."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.compressors = {}
        for lang, words in dictionaries.items():
            data = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, margin from 0 to 1, and whether the margin is wide enough to accept it."""
        if not self.compressors or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, False
        data = letters(text)
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self.compressors.items())
        second = sizes[1][0] if len(sizes) > 1 else len(data) + sizes[0][0]
        margin = (second - sizes[0][0]) / second
        return sizes[0][1], margin, margin >= MIN_MARGIN


def predict_language(text: str | Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct for each text: ``lang_pred``, ``score`` (the margin, 0 to 1) and ``accepted``.

    ``und`` with score 0 for NULL, empty and letterless texts, and when nothing was learned.
    Equal sizes go to the language that sorts first, with a score of 0.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])
    made: list[Classifier] = []

    def classify(texts: pa.Array) -> pa.Array:
        found = zip(*(made[0].predict(t) for t in texts.to_pylist()))
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(found, kind)], fields=list(kind))

    def run(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Classifier(dictionaries))
        return map_texts(classify, texts, kind)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "struct<lang_pred: string, score: double, accepted: boolean>")(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one in five, by the checksum of its id, is held out of learning."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    dictionaries = fit_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language("text", dictionaries).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
