"""Format conversations as token sequences with a loss mask.

Each turn becomes ``<|turn|>role<|text|>text<|end|>``.  The three marks are reserved
ids above the vocabulary, spliced between separately encoded segments, so no text can
produce them.  Control strings inside a text (the marks and those of common chat
templates) get a backslash after their first character, one more than they had, which
reading back removes.  The loss mask covers the assistants' texts and nothing else; it
is the running sum of +1 where such a text starts and -1 where it ends.

Texts are encoded before conversations are brought together, so that work spreads
evenly; then each partition is read in order, one turn at a time, and a conversation
of any length needs the memory of one turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.llm.tokens import VOCABULARY, encoder
from cartera.llm.words import text_slices

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
TURN, TEXT, END = (VOCABULARY + k for k in range(3))
#: Strings that chat templates use to steer a model; texts must not contain them as they are.
CONTROL_STRINGS = (
    *MARKS, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>",
)
_PLAIN = re.compile("|".join(rf"(?:{re.escape(s[0])}(?=\\*{re.escape(s[1:])}))" for s in CONTROL_STRINGS))
_ESCAPED = re.compile("|".join(rf"(?:{re.escape(s[0])}\\(?=\\*{re.escape(s[1:])}))" for s in CONTROL_STRINGS))


def escape(text: str) -> str:
    """``text`` with one more backslash inside each control string."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(lambda m: m[0][0], text)


def format_turns(rows: DataFrame, tokenizers: str) -> DataFrame:
    """Format conversation rows (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    One row per turn, with each conversation's turns together and in order of ``turn`` (NULL
    first; ties by role, then text): ``conv_id``; ``position`` from 0; ``formatted``, the turn as
    text; ``token_start``, its first token's place in the conversation; ``tokens``, 32-bit ids;
    ``loss_mask``, a byte 0 or 1 for each token.  NULL roles and texts count as empty; repeated
    rows are turns of their own.  A conversation's sequence is its rows joined by position.
    """
    source = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in source.schema}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizers)
        for batch in text_slices(batches, "text"):
            parts = []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                head, body = (np.array(code.encode_ordinary(escape(x)), "<u4") for x in (role, text))
                ids = np.concatenate([[TURN], head, [TEXT], body, [END]]).astype("<u4")
                steps = np.zeros(len(ids), np.int8)
                if role == "assistant" and len(body):
                    steps[len(head) + 2] += 1
                    steps[-1] -= 1
                formatted = MARKS[0] + escape(role) + MARKS[1] + escape(text) + MARKS[2]
                parts.append((formatted, ids.tobytes(), np.cumsum(steps, dtype=np.int8).tobytes()))
            made = [pa.array(c, t) for c, t in zip(zip(*parts), (pa.string(), pa.binary(), pa.binary()))]
            names = ["conv_id", "turn", "role", "formatted", "tokens", "loss_mask"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names[:3]), *made], names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, position, start = object(), 0, 0
        for batch in batches:
            places = []
            for conv_id, tokens in zip(batch.column("conv_id").to_pylist(), batch.column("tokens")):
                if conv_id != last:
                    last, position, start = conv_id, 0, 0
                places.append((position, start))
                position, start = position + 1, start + len(tokens.as_buffer()) // 4
            at, begin = (pa.array(c, pa.int64()) for c in zip(*places)) if places else [pa.array([], pa.int64())] * 2
            columns = [batch.column("conv_id"), at, batch.column("formatted"), begin]
            yield pa.RecordBatch.from_arrays(
                [*columns, batch.column("tokens"), batch.column("loss_mask")],
                ["conv_id", "position", "formatted", "token_start", "tokens", "loss_mask"],
            )

    encoded = source.mapInArrow(
        encode, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, formatted string, "
        "tokens binary, loss_mask binary"
    )
    together = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return together.mapInArrow(
        place, f"conv_id {kinds['conv_id']}, position long, formatted string, token_start long, "
        "tokens binary, loss_mask binary"
    )


def read_turn(tokens: bytes, tokenizers: str) -> tuple[str, str]:
    """Role and text of one formatted turn, from its tokens."""
    ids = np.frombuffer(tokens, "<u4")
    middle = int(np.flatnonzero(ids == TEXT)[0])
    code = encoder(tokenizers)
    role, text = (code.decode_bytes(x.tolist()).decode() for x in (ids[1:middle], ids[middle + 1 : -1]))
    return unescape(role), unescape(text)


def read_loss_text(tokens: bytes, loss_mask: bytes, tokenizers: str) -> str:
    """Unescaped text of the tokens that the loss mask covers."""
    ids = np.frombuffer(tokens, "<u4")[np.frombuffer(loss_mask, np.int8) == 1]
    return unescape(encoder(tokenizers).decode_bytes(ids.tolist()).decode())


def digest_conversations(formatted: DataFrame, tokenizers: str) -> DataFrame:
    """One row per conversation of :func:`format_turns`, read back from its tokens and mask.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_chars`` and
    ``loss_sha256`` describe the text under the loss mask; ``formatted_chars`` is the formatted
    length.  Comparing the digests with those of the input rows proves that nothing was lost.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, n, loss_chars, chars, turns, loss, kind = None, 0, 0, 0, hashlib.sha256(), hashlib.sha256(), None
        done: list[tuple] = []

        def rows() -> pa.RecordBatch:
            taken = list(zip(*done))
            done.clear()
            kinds = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(taken, kinds)], names)

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "position", "formatted", "tokens", "loss_mask"))
            for conv_id, position, text, tokens, mask in zip(*columns):
                if position == 0 and n:
                    done.append((last, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    n, loss_chars, chars, turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                last, n, chars = conv_id, n + 1, chars + len(text)
                turns.update("{}\n{}\n".format(*read_turn(tokens, tokenizers)).encode())
                under = read_loss_text(tokens, mask, tokenizers)
                loss_chars += len(under)
                loss.update(under.encode())
            if done:
                yield rows()
        if n:
            done.append((last, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            yield rows()

    return formatted.mapInArrow(
        run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
