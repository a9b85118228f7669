"""Quality rules: an isolation forest over rule statistics of whole texts.

Each text gets a few counts that hand-written rules use (repeated word windows, repeated
lines, symbols, capitals and so on).  Trees split a sample of labelled documents at random
statistics and random values; a document that random splits isolate after a short path is
unlike the others.  The path length below which documents are rejected is calibrated from the
labels: the cut with the best balance of junk rejected and clean documents kept, among the cuts
that keep :data:`MIN_KEPT` of the clean labelled rows.

The model is fitted on the driver from at most :data:`MAX_LABELLED` labelled rows; it is a few
hundred kilobytes whatever the corpus holds.  Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.words import SPACE, Words, find_words, map_texts, mix
from cartera.sources.tables import table_path

#: Labelled rows that a forest is fitted and calibrated on; those of smallest id hash are taken.
MAX_LABELLED = 20_000
TREES, SAMPLE, SEED = 200, 256, 7
#: Share of clean labelled rows that every allowed threshold keeps.
MIN_KEPT = 0.995
#: A text fails the base rule below this many words, or with more than this percentage of repeated ones.
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
REPEAT_WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHAPES = ("upper", "digits", "marks", "lines", "word_ends", "distinct")
_UPPER, _DIGIT, _SYMBOL, _MARK, _END = (np.zeros(256, bool) for _ in range(5))
_UPPER[65:91] = _DIGIT[48:58] = True
_SYMBOL[list(b"#*$%&|<>")] = _MARK[list(b"!?")] = _END[list(b".,;:")] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_words(words: Words) -> np.ndarray:
    """Words inside a window of :data:`REPEAT_WINDOW` words that its text holds twice or more."""
    codes, at = words.shingles(REPEAT_WINDOW)
    texts = words.texts
    keys = mix(codes ^ mix(texts[at].astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    cover = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + REPEAT_WINDOW, -1)
    return np.bincount(texts[np.cumsum(cover[:-1]) > 0], minlength=len(words.counts))


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts of every text: :data:`COUNTS` and :data:`SHAPES`; zeros for NULL and empty texts.

    ``word_chars``: code points in words.  ``n_symbols``: characters of ``#*$%&|<>``.
    ``n_dup_lines``: lines with a word that equal an earlier line.  ``n_repeat_words``: words in
    five-word windows that occur twice or more in the text, the first occurrence included.
    """
    words = find_words(column)
    data, offsets, n = words.data, words.offsets, len(words.counts)
    code_points = ((data & 0xC0) != 0x80) & ~SPACE[data]
    lines = np.zeros(n, np.int64)
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, breaks, side="right") - 1
    n_breaks = np.bincount(owner, minlength=n)
    raw = data.tobytes()
    for i in np.flatnonzero(n_breaks):
        full = [x for x in raw[offsets[i] : offsets[i + 1]].split(b"\n") if x and not x.isspace()]
        lines[i] = len(full) - len(set(full))
    texts = words.texts
    order = np.lexsort((words.codes, texts))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (words.codes[order][1:] != words.codes[order][:-1]) | (texts[order][1:] != texts[order][:-1])
    last = data[words.ends - 1]
    return {
        "n_words": words.counts,
        "word_chars": _per_text(code_points, offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": lines,
        "n_repeat_words": _repeated_words(words),
        "upper": _per_text(_UPPER[data], offsets),
        "digits": _per_text(_DIGIT[data], offsets),
        "marks": _per_text(_MARK[data], offsets),
        "lines": n_breaks + 1,
        "word_ends": np.bincount(texts[_END[last]], minlength=n),
        "distinct": np.bincount(texts[order][fresh], minlength=n),
    }


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of rates from 0 to 1 per text, which hardly depend on its length.

    Rates without an upper limit are bent, so that a few extreme texts don't stretch the range
    that splits are drawn from.
    """
    bent = lambda rate: rate / (rate + 0.2)
    n = np.maximum(counts["n_words"], 1).astype(float)
    chars = np.maximum(counts["word_chars"], 1)
    return np.column_stack([
        bent(counts["n_symbols"] / n),
        counts["n_dup_lines"] / np.maximum(counts["lines"], 1),
        counts["n_repeat_words"] / n,
        counts["upper"] / chars,
        bent(counts["marks"] / n),
    ])


@dataclass
class Forest:
    """Random trees as arrays: ``split[tree, node]`` is a feature, or -1 at a leaf."""

    split: np.ndarray
    value: np.ndarray
    depth: np.ndarray  #: at leaves, the path length with what an average tree of the leaf's rows would add
    threshold: float

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for split, value, depth in zip(self.split, self.value, self.depth):
            at = np.zeros(len(rows), np.int64)
            while (inner := split[at] >= 0).any():
                i, node = every[inner], at[inner]
                at[i] = 2 * node + 1 + (rows[i, split[node]] >= value[node])
            total += depth[at]
        return total / len(self.split)


def _expected_depth(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def fit_forest(rows: np.ndarray, clean: np.ndarray) -> Forest:
    """Fit trees on labelled feature rows and calibrate the threshold; without both labels it rejects nothing."""
    random = np.random.Generator(np.random.PCG64(SEED))
    height = int(np.ceil(np.log2(SAMPLE)))
    nodes = 2 ** (height + 1) - 1
    split, value, depth = np.full((TREES, nodes), -1), np.zeros((TREES, nodes)), np.zeros((TREES, nodes))
    if len(rows) < 2:
        return Forest(split, value, depth, -1.0)
    normal = rows[clean] if clean.any() else rows
    for tree in range(TREES):
        held = normal[random.choice(len(normal), min(SAMPLE, len(normal)), replace=False)]
        waiting = [(0, 0, held, rows.min(0), rows.max(0))]
        while waiting:
            node, level, held, low, high = waiting.pop()
            wide = np.flatnonzero(high > low)
            if level == height or len(held) < 2 or not len(wide):
                depth[tree, node] = level + _expected_depth(len(held))
                continue
            feature = random.choice(wide)
            cut = random.uniform(low[feature], high[feature])
            split[tree, node], value[tree, node] = feature, cut
            right = held[:, feature] >= cut
            below, above = high.copy(), low.copy()
            below[feature] = above[feature] = cut
            waiting += [(2 * node + 1, level + 1, held[~right], low, below)]
            waiting += [(2 * node + 2, level + 1, held[right], above, high)]
    forest = Forest(split, value, depth, -1.0)
    if clean.any() and not clean.all():
        length = forest.path_length(rows)
        good, bad = np.sort(length[clean]), np.sort(length[~clean])
        cuts = np.unique(length)
        kept = 1 - np.searchsorted(good, cuts) / len(good)
        caught = np.searchsorted(bad, cuts) / len(bad)
        forest.threshold = float(cuts[np.argmax(np.where(kept >= MIN_KEPT, kept + caught, -1))])
    return forest


def labelled_rows(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and clean flags of at most :data:`MAX_LABELLED` labelled documents.

    Ids that repeat count once, with their lowest label; rows without id or label are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    kind = pa.list_(pa.float64())

    def rates(text: pa.Array) -> pa.Array:
        return map_texts(lambda t: pa.array(features(text_statistics(t)).tolist(), kind), text, kind)

    rates.__annotations__ = {"text": pa.Array, "return": pa.Array}
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "quality", F.arrow_udf(rates, "array<double>")("text").alias("rates"))
    found = rows.dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    return np.array([r.rates for r in found]), np.array([r.quality == 1 for r in found], bool)


def fit_quality(docs: DataFrame, labels: DataFrame) -> Forest:
    """Fit and calibrate the forest for ``docs`` (``doc_id``, ``text``) from ``labels`` (``doc_id``, ``quality`` 0 or 1)."""
    return fit_forest(*labelled_rows(docs, labels))


VERDICT_TYPE = ", ".join([*(f"{name}: bigint" for name in COUNTS), "base_failed: boolean", "path_length: double", "kept: boolean"])


def quality_verdict(text: str | Column, forest: Forest) -> Column:
    """A struct for each text: the rule counts, ``base_failed``, ``path_length`` and ``kept``.

    NULL and empty texts have no words, so they fail the base rule.  Equal texts get equal verdicts.
    """
    kind = pa.struct([(name, pa.int64()) for name in COUNTS]
                     + [("base_failed", pa.bool_()), ("path_length", pa.float64()), ("kept", pa.bool_())])

    def judge(texts: pa.Array) -> pa.Array:
        counts = text_statistics(texts)
        n = counts["n_words"]
        failed = (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
        length = forest.path_length(features(counts))
        columns = [*(counts[name].astype(np.int64) for name in COUNTS), failed, length, ~failed & (length >= forest.threshold)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(kind))

    def run(texts: pa.Array) -> pa.Array:
        return map_texts(judge, texts, kind)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, f"struct<{VERDICT_TYPE}>")(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, with the forest calibrated on ``labels``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    forest = fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.select("doc_id", quality_verdict("text", forest).alias("verdict")).select("doc_id", "verdict.*")
