"""Pack tokenized documents into fixed-length training sequences of even attention cost.

Attention over a piece of ``n`` tokens costs about ``n + n**2 / QUADRATIC_AT``: a
linear part for projections and a quadratic part for the scores, which counts
inside one piece only because documents in a sequence do not see each other.

Every task packs its own partition, so nothing is shuffled:

1. A document's full-length pieces are sequences of their own.
2. The remaining tails, longest first, go to the sequence of lowest cost that
   still has room.
3. Tails that fit nowhere whole are cut to fill the gaps, cheapest sequence first.
4. What is left (less than one sequence) moves on to the next window of documents;
   at the end of the partition it fills sequences whose lengths are powers of two.

So no sequence needs padding, whatever the lengths are.  A task holds the tokens of
one window and of one document at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.tokens import encoder, tokenizer_folder
from cartera.llm.words import text_slices
from cartera.sources.tables import table_path

#: Tokens of a full sequence.
CAPACITY = 1024
#: Piece length at which the quadratic part of the cost equals the linear part.
QUADRATIC_AT = 4096
#: Id after each document.
END_ID = 0
#: Tokens that a task gathers before it packs them.
WINDOW_TOKENS = 1 << 20


def attention_cost(length: np.ndarray | int) -> np.ndarray | float:
    """Cost of attention over one piece, in units of one token's linear cost."""
    return length + length * length / QUADRATIC_AT


def assign(lengths: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Fill whole sequences from tails shorter than ``capacity``.

    Returns sequences as lists of (tail, start, length); the last list holds what does not
    fill a sequence.  Equal tails are taken in order, so results repeat.
    """
    n = int(lengths.sum()) // capacity
    sequences: list[list[tuple[int, int, int]]] = [[] for _ in range(n + 1)]
    room, cost = np.full(n, capacity), np.zeros(n)
    unplaced = []
    for tail in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[tail])
        at = int(np.argmin(np.where(room >= length, cost, np.inf))) if n else 0
        if n and room[at] >= length:
            sequences[at].append((tail, 0, length))
            room[at] -= length
            cost[at] += attention_cost(length)
        else:
            unplaced.append(tail)
    gaps = iter([*np.argsort(cost, kind="stable")[room[np.argsort(cost, kind="stable")] > 0].tolist(), n])
    at = next(gaps)
    for tail in unplaced:
        start, end = 0, int(lengths[tail])
        while start < end:
            while at < n and not room[at]:
                at = next(gaps)
            length = end - start if at == n else min(end - start, int(room[at]))
            sequences[at].append((tail, start, length))
            if at < n:
                room[at] -= length
            start += length
    return sequences


class _Packer:
    """Packs the documents of one partition, window by window."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.sequence = capacity, first_sequence
        self.tails: list[tuple[object, int, int, np.ndarray]] = []  # doc_id, doc_tokens, start, ids
        self.held = 0
        self.rows: list[tuple] = []

    def put(self, pieces: list[tuple[object, int, int, np.ndarray]]) -> None:
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            self.rows.append((doc_id, start, len(ids), doc_tokens, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self.put([(doc_id, len(ids), start, ids[start : start + self.capacity])])
        if whole < len(ids):
            self.tails.append((doc_id, len(ids), whole, ids[whole:].copy()))
            self.held += len(ids) - whole

    def pack(self) -> None:
        tails, self.tails, self.held = self.tails, [], 0
        *full, rest = assign(np.array([len(t[3]) for t in tails], np.int64), self.capacity)
        cut = lambda i, a, n: (tails[i][0], tails[i][1], tails[i][2] + a, tails[i][3][a : a + n])
        for sequence in full:
            self.put([cut(*piece) for piece in sequence])
        self.tails = [cut(*piece) for piece in rest]
        self.held = sum(len(t[3]) for t in self.tails)

    def finish(self) -> None:
        self.pack()
        pieces = self.tails[::-1]
        while self.held:
            size = 1 << (self.held.bit_length() - 1)
            self.held -= size
            taken = []
            while size:
                doc_id, doc_tokens, start, ids = pieces.pop()
                taken.append((doc_id, doc_tokens, start, ids[:size]))
                if len(ids) > size:
                    pieces.append((doc_id, doc_tokens, start + size, ids[size:]))
                size -= min(size, len(ids))
            self.put(taken)
        self.tails = []


def pack_documents(docs: DataFrame, tokenizers: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    One row per piece: ``doc_id``; ``start`` and ``length``, its place in the document's ids;
    ``doc_tokens``, ids of the document with the closing one; ``sequence_id`` and ``offset``,
    where it stands; ``tokens``, its ids as little-endian 32-bit numbers.  NULL and empty texts
    have the closing id alone.  Rows are packed one by one, so repeated rows and ids stay, and an
    empty table gives no pieces.
    """
    source = docs.select("doc_id", "text")
    columns = "start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizers)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        schema = None

        def rows() -> pa.RecordBatch:
            taken, packer.rows = packer.rows, []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*taken), schema)], schema=schema)

        for batch in text_slices(batches, "text"):
            schema = schema or pa.schema(
                [("doc_id", batch.schema.field("doc_id").type)]
                + [(name, pa.int64()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")]
                + [("tokens", pa.binary())]
            )
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                packer.add(doc_id, np.array([*code.encode(text or "", allowed_special="all"), END_ID], "<u4"))
            if packer.held >= WINDOW_TOKENS:
                packer.pack()
            if packer.rows:
                yield rows()
        packer.finish()
        if packer.rows:
            yield rows()

    return source.mapInArrow(run, f"doc_id {id_type}, {columns}")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all ``documents`` in sequences of 1024 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = pack_documents(docs, tokenizer_folder())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
