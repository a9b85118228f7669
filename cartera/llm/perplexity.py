"""Score texts with an interpolated modified Kneser-Ney bigram model of the corpus.

Counting is three Spark jobs over whole texts, and nothing of the corpus passes the driver:

1. Words are counted; each shard of the vocabulary is a sorted array of word codes with counts.
   A word's place in all shards together is its number.
2. Pairs of neighbouring words are counted.  A pair code is both numbers in 64 bits; codes are dealt to
   shards by a hash, so that the pairs of a frequent word are spread over all of them, and each shard
   is a sorted array of codes with counts.
3. The shards add up, for each word, the different words before it and what follows it.

Counts have up to 64 bits and are stored in as few bytes as the largest of an array needs.

The arrays are files in the session's shared folder.  Workers map them into memory and look up
the sorted pairs of a slice of texts, so a worker touches only the pages that it needs and holds
none of the model itself.  If the shared folder is no mounted path, a worker first copies an
array into an unnamed temporary file.

Every text ends with an end token, which also stands before the first word of the next.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.words import find_words, map_texts, mix, text_slices
from cartera.sources.tables import table_path
from cartera.sources.workspace import run_dir

#: Code of the end token; no word has it, but for a chance near 2**-64.
END = np.uint64(0x5D1F0A3C9B7E2468)
#: A corpus has fewer different words than this.
MOST_WORDS = 1 << 32
#: Distinct codes that a task gathers before it sends them on.
GATHER = 4_000_000


# --- arrays in the shared folder ----------------------------------------------------------------


def save_array(folder: str, values: np.ndarray) -> str:
    """Write an array to a new file; its name depends on its content only, so a repeated task writes the same file."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{values.dtype.str[1:]}-{hashlib.sha256(values.tobytes()).hexdigest()[:32]}-{len(values)}"
    part = f"{path}/{name}.{np.random.default_rng().integers(2**62):x}"
    with store.open_output_stream(part) as file:
        file.write(values.tobytes())
    store.move(part, f"{path}/{name}")
    return name


@lru_cache(maxsize=4096)
def open_array(folder: str, name: str) -> np.ndarray:
    """An array of :func:`save_array`, mapped into memory."""
    kind, _, length = name.split("-")
    if length == "0":
        return np.zeros(0, kind)
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{path}/{name}") as file:
        while block := file.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, kind, "r")


def narrow(counts: np.ndarray) -> np.ndarray:
    """The same counts in the fewest bytes that hold the largest."""
    most = int(counts.max()) if counts.size else 0
    return counts.astype(f"<u{next(n for n in (1, 2, 4, 8) if most < 1 << 8 * n)}")


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts (one number or a line of them for each key)."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts, axis=0) if len(keys) else counts


def _dealt(shard: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each shard, its keys in the order given."""
    order = np.argsort(shard, kind="stable")
    shard, keys, counts = shard[order], keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(shard) else []
    ends = np.append(starts[1:], len(shard)) if len(shard) else []
    parts = [slice(a, b) for a, b in zip(starts, ends)]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([int(shard[p.start]) for p in parts], pa.int64()),
            pa.array([keys[p].astype("<u8").tobytes() for p in parts], pa.binary()),
            pa.array([narrow(counts[p]).tobytes() for p in parts], pa.binary()),
        ],
        ["shard", "keys", "counts"],
    )


_DEALT = "shard long, keys binary, counts binary"


def _merged(table: pa.Table, width: int = 1) -> tuple[int, np.ndarray, np.ndarray]:
    """Shard, distinct keys and sums of all rows of a shard, which have ``width`` counts for each key."""
    keys = [np.frombuffer(k, "<u8") for k in table["keys"].to_pylist()]
    counts = [np.frombuffer(c, f"<u{len(c) // (len(k) * width)}").astype(np.int64) for k, c in zip(keys, table["counts"].to_pylist())]
    counts = np.concatenate(counts)
    return table["shard"][0].as_py(), *add_up(np.concatenate(keys), counts.reshape(-1, width) if width > 1 else counts)


def _counter(make: Callable[[pa.RecordBatch], np.ndarray], shard_of: Callable[[np.ndarray], np.ndarray]):
    """Count the keys that ``make`` finds in each slice of texts, adding up before they are sent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting, n = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
        for batch in text_slices(batches, "text"):
            waiting.append(np.unique(make(batch), return_counts=True))
            n += len(waiting[-1][0])
            if n >= GATHER:
                keys, counts = add_up(*(np.concatenate(x) for x in zip((keys, counts), *waiting)))
                waiting, n = [], 0
                if len(keys) >= GATHER:
                    yield _dealt(shard_of(keys), keys, counts)
                    keys, counts = keys[:0], counts[:0]
        keys, counts = add_up(*(np.concatenate(x) for x in zip((keys, counts), *waiting)))
        yield _dealt(shard_of(keys), keys, counts)

    return run


# --- the model ----------------------------------------------------------------------------------


def discounts(n: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more; ``n[k]``: keys that occur k times."""
    n1, n2, n3, n4 = (float(x) for x in n[1:5])
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


def tally(counts: np.ndarray) -> np.ndarray:
    """How many counts are 0, 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[:5]


@dataclass
class Model:
    """Names of a model's arrays by shard, and its few totals."""

    folder: str
    words: list[str]  #: sorted word codes
    counts: list[str]  #: their counts
    first: np.ndarray  #: number of each shard's first word, and of all words
    tokens: int
    pairs: list[str] | None = None  #: sorted pair codes
    pair_counts: list[str] | None = None
    followers: list[str] | None = None  #: for each word: pairs that start with it once, twice, more often; their counts' sum
    before: list[str] | None = None  #: for each word: different words before it
    pair_discount: np.ndarray | None = None
    word_discount: np.ndarray | None = None
    word_spare: float = 0.0  #: probability that discounts leave for words in general
    n_pairs: int = 0

    def shard_of_code(self, codes: np.ndarray) -> np.ndarray:
        return ((codes >> np.uint64(32)) * np.uint64(len(self.first) - 1) >> np.uint64(32)).astype(np.int64)

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """Numbers of words; -1 for unknown ones.  ``codes`` must be in order."""
        found = np.full(len(codes), -1)
        cuts = np.searchsorted(self.shard_of_code(codes), np.arange(len(self.first)))
        for shard in np.flatnonzero(np.diff(cuts)):
            part, known = slice(cuts[shard], cuts[shard + 1]), open_array(self.folder, self.words[shard])
            if len(known):
                at = np.minimum(np.searchsorted(known, codes[part]), len(known) - 1)
                found[part] = np.where(known[at] == codes[part], at + self.first[shard], -1)
        return found

    def take(self, names: list[str], numbers: np.ndarray, width: int = 1) -> np.ndarray:
        """Values of words by number, which must be in order; zeros for -1."""
        values = np.zeros((len(numbers), width), np.int64)
        cuts = np.searchsorted(numbers, self.first)
        for shard in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[shard], cuts[shard + 1])
            values[part] = open_array(self.folder, names[shard]).reshape(-1, width)[numbers[part] - self.first[shard]]
        return values if width > 1 else values[:, 0]

    def pair_count(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of pair codes, which must be in order."""
        values, shards = np.zeros(len(pairs), np.int64), self.shard_of_code(mix(pairs))
        order = np.argsort(shards, kind="stable")
        cuts = np.searchsorted(shards[order], np.arange(len(self.first)))
        for shard in np.flatnonzero(np.diff(cuts)):
            part, known = order[cuts[shard] : cuts[shard + 1]], open_array(self.folder, self.pairs[shard])
            if len(known):
                at = np.minimum(np.searchsorted(known, pairs[part]), len(known) - 1)
                counts = open_array(self.folder, self.pair_counts[shard])
                values[part] = np.where(known[at] == pairs[part], counts[at], 0)
        return values


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token codes of all texts, each text's end included, and the place of each end."""
    words = find_words(column, lower=True)
    codes = np.insert(words.codes, np.cumsum(words.counts), END)
    return codes, np.cumsum(words.counts + 1) - 1


def _pairs(model: Model, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all tokens and of those before them, and the place of each text's end."""
    codes, ends = tokens_of(column)
    distinct, at = np.unique(np.append(codes, END), return_inverse=True)
    numbers = model.numbers(distinct)[at]
    last = np.concatenate([numbers[-1:], numbers[:-2]])
    return numbers[:-1], last, ends


def fit_model(texts: DataFrame) -> Model:
    """Count ``text`` of every row (NULL: empty) and return the model.

    A corpus with :data:`MOST_WORDS` different words or more is refused, as pair codes have 32 bits for a word.
    """
    spark, source = texts.sparkSession, texts.select("text")
    folder = run_dir(spark, "language-model")
    shards = 2 * max(4, source.rdd.getNumPartitions())
    empty = save_array(folder, np.zeros(0, "<u8"))
    model = Model(folder, [empty] * shards, [empty] * shards, np.zeros(shards + 1, np.int64), 0)

    def save_words(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        names = save_array(folder, keys), save_array(folder, narrow(counts))
        return pa.table({"shard": [shard], "words": [names[0]], "counts": [names[1]], "n": [len(keys)], "tokens": [int(counts.sum())]})

    counted = source.mapInArrow(_counter(lambda b: tokens_of(b.column("text"))[0], model.shard_of_code), _DEALT)
    sizes = np.zeros(shards, np.int64)
    for row in counted.groupBy("shard").applyInArrow(save_words, "shard long, words string, counts string, n long, tokens long").collect():
        model.words[row.shard], model.counts[row.shard], sizes[row.shard] = row.words, row.counts, row.n
        model.tokens += row.tokens
    model.first = np.concatenate([[0], np.cumsum(sizes)])
    if model.first[-1] >= MOST_WORDS:
        raise ValueError(f"{model.first[-1]} different words are too many; leave out rare words or markup, or split the corpus")

    def pair_codes(batch: pa.RecordBatch) -> np.ndarray:
        numbers, last, _ = _pairs(model, batch.column("text"))
        return last.astype(np.uint64) << np.uint64(32) | numbers.astype(np.uint64)

    def save_pairs(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        names = [save_array(folder, keys), save_array(folder, narrow(counts))]
        return pa.table({"shard": [shard], "names": [names], "tally": [tally(counts).tolist()]})

    paired = source.mapInArrow(_counter(pair_codes, lambda pairs: model.shard_of_code(mix(pairs))), _DEALT)
    found = paired.groupBy("shard").applyInArrow(save_pairs, "shard long, names array<string>, tally array<long>").collect()
    model.pairs, model.pair_counts = [empty] * shards, [empty] * shards
    for row in found:
        model.pairs[row.shard], model.pair_counts[row.shard] = row.names
    model.pair_discount = discounts(np.sum([r.tally for r in found], axis=0) if found else np.zeros(5))

    def around_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """By word: different words before it; pairs that start with it once, twice, more often; their counts' sum."""
        for row in (r for batch in batches for r in batch.to_pylist()):
            pairs, counts = open_array(folder, row["pairs"]), open_array(folder, row["counts"]).astype(np.int64)
            after = np.column_stack([np.zeros_like(counts), counts == 1, counts == 2, counts > 2, counts])
            second, before = np.unique(pairs & np.uint64(MOST_WORDS - 1), return_counts=True)
            numbers, sums = add_up(np.append(pairs >> np.uint64(32), second), np.concatenate([after, np.pad(before[:, None], ((0, 0), (0, 4)))]))
            yield _dealt(np.searchsorted(model.first, numbers.astype(np.int64), side="right") - 1, numbers, sums)

    def save_around(table: pa.Table) -> pa.Table:
        shard, numbers, sums = _merged(table, 5)
        around = np.zeros((model.first[shard + 1] - model.first[shard], 5), np.int64)
        around[numbers.astype(np.int64) - model.first[shard]] = sums
        before = around[:, 0]
        names = [save_array(folder, narrow(before)), save_array(folder, narrow(around[:, 1:]).ravel())]
        return pa.table({"shard": [shard], "names": [names], "tally": [tally(before).tolist()], "n": [int(before.sum())], "more": [int((before > 2).sum())]})

    files = spark.createDataFrame(list(zip(model.pairs, model.pair_counts)), "pairs string, counts string").repartition(shards)
    sums = files.mapInArrow(around_words, _DEALT).groupBy("shard")
    done = sums.applyInArrow(save_around, "shard long, names array<string>, tally array<long>, n long, more long").collect()
    model.before, model.followers = [empty] * shards, [empty] * shards
    for row in done:
        model.before[row.shard], model.followers[row.shard] = row.names
    n, model.n_pairs = np.sum([r.tally for r in done], axis=0) if done else np.zeros(5), sum(r.n for r in done)
    model.word_discount = discounts(n)
    kept = np.array([0, n[1], n[2], sum(r.more for r in done)]) * model.word_discount
    model.word_spare = float(kept.sum() / model.n_pairs) if model.n_pairs else 1.0
    return model


# --- scoring ------------------------------------------------------------------------------------


def _by_number(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(numbers, return_inverse=True)


def token_scores(model: Model, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of all texts: log10 probability, count in the corpus; and the place of each text's end."""
    numbers, last, ends = _pairs(model, column)
    distinct, at = _by_number(numbers)
    counts = model.take(model.counts, distinct)[at]
    before = model.take(model.before, distinct)
    discount = model.word_discount[np.minimum(before, 3)]
    vocabulary = int(model.first[-1]) + 1
    general = ((before - discount) / max(1, model.n_pairs) + model.word_spare / vocabulary)[at]
    heads, where = _by_number(last)
    once, twice, more, total = model.take(model.followers, heads, 4)[where].T
    spare = once * model.pair_discount[1] + twice * model.pair_discount[2] + more * model.pair_discount[3]
    known = (numbers >= 0) & (last >= 0)
    codes = np.where(known, last, 0).astype(np.uint64) << np.uint64(32) | np.where(known, numbers, 0).astype(np.uint64)
    pairs, place = _by_number(codes)
    seen = np.where(known, model.pair_count(pairs)[place], 0)
    held = seen - model.pair_discount[np.minimum(seen, 3)]
    chance = np.where(total > 0, (held + spare * general) / np.maximum(total, 1), general)
    return np.log10(chance), counts, ends


SCORE_TYPE = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"


def score_text(text: str | Column, model: Model) -> Column:
    """A struct for each text: tokens, those that the corpus has, and log10 probabilities.

    ``score`` is the model's; ``base_score`` that of single tokens with one added to each count.
    NULL and empty texts are an end token alone.  Perplexity is ``10 ** (-score / n_tokens)``.
    """
    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def score(texts: pa.Array) -> pa.Array:
        chance, counts, ends = token_scores(model, texts)
        single = np.log10((counts + 1) / (model.tokens + model.first[-1] + 1))
        starts = np.concatenate([[0], ends[:-1] + 1])
        columns = [ends - starts + 1, *(np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), single, chance))]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(kind))

    def run(texts: pa.Array) -> pa.Array:
        return map_texts(score, texts, kind)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, SCORE_TYPE)(text)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document; one in seven, by the checksum of its id, is held out of the counts."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = fit_model(docs.where(~F.coalesce(held_out, F.lit(False))))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_text("text", model).alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "found.base_score", "found.score",
    )
