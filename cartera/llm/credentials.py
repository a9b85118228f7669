"""Find credentials in whole texts: fixed formats, and strings that pass as random.

Three formats are matched by pattern: a value assigned to a name like ``password`` or ``token``,
access key ids, and long hexadecimal strings.  Other strings of at least :data:`MIN_RANDOM`
characters go through a test battery over the alphabet of the encoding that they seem to be in:

* chi-squared: are all characters of the alphabet equally frequent?
* runs: do characters switch between the alphabet's halves as often as by chance?
* serial correlation: does a character say anything about the next?

A string is reported if it is consistent with chance in all three tests, and if ordinary writing
would hardly produce it.  Writing is a chain of characters: digits seldom stand among letters, case
seldom changes, and some letter pairs are far more frequent than others.  How much likelier random
characters are to give the string than this chain bounds its p-value.  Every character adds
evidence, so even the shortest keys stand out among thousands of other strings, and the
Benjamini-Hochberg procedure over the strings of a text bounds the share of false reports.

Texts are independent, so this is one pass without a shuffle.
"""

from __future__ import annotations

import re
from math import erfc, exp, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.words import map_texts, text_buffer
from cartera.sources.tables import table_path

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ASSIGN_MIN, ACCESS_MIN, HEX_MIN, MIN_RANDOM = 8, 16, 32, 20
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(rf"[0-9a-f]{{{HEX_MIN},}}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_VALUE = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_RANDOM},}}=*")
_NAMES = ("passw", "secret", "token", "api")
_IN_LONG = np.zeros(256, bool)
_IN_LONG[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True

#: Alphabets by encoding, the narrowest first.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Percentages of the letters a to z in English.
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8,
           0.98, 2.4, 0.15, 2.0, 0.074)
#: Bits of surprise at the letters a to z after each letter, a to z, in the words and names of Python's standard library.
LETTER_PAIRS = """
95449759496344959343668779 38673999439388469457399949 39683893594489289573599989 48751779399487489546499869
48446679899353857333867479 39874489299498399355498979 58882954399564689436479998 29982999398778399574699999
66455559898442369533969796 59691999797999379959399999 58771869399495769637684979 47852299399498479845499959
35981999499658339957599989 39433639597686379943569989 75448769696542549354465899 29772897599399349363589959
89889999999695988669199999 38662859497754389444578969 59591885497788559842598969 39672793399678479455498959
65673669599343749243999999 19991999499988699999999999 39864893299685499358998999 58284798499669839861999869
86674788499554629632875999 49981997399667479889999979
""".split()
#: Chance of a small letter, a capital, a digit and a sign after each of these in names, paths and numbered words.
CLASS_CHANGES = ((0.75, 0.09, 0.06, 0.10), (0.40, 0.45, 0.06, 0.09), (0.15, 0.12, 0.55, 0.18), (0.50, 0.25, 0.20, 0.05))
#: Least chance, in each test, of a string that counts as random.
CHANCE = 0.001
#: Bound on the share of false reports.
FALSE_SHARE = 0.01


def _writing() -> np.ndarray:
    """Logarithm of the chance of each ASCII character after each other one in writing."""
    kinds = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "+/-_")
    pairs = 0.5 ** np.array([[int(bits) for bits in row] for row in LETTER_PAIRS])
    pairs /= pairs.sum(1, keepdims=True)
    chances = np.ones((128, 128))
    for i, before in enumerate(kinds):
        for j, after in enumerate(kinds):
            within = np.array(LETTERS) / sum(LETTERS) if j < 2 else np.full(len(after), 1 / len(after))
            chances[np.ix_(list(before.encode()), list(after.encode()))] = CLASS_CHANGES[i][j] * (pairs if i < 2 and j < 2 else within)
    return np.log(chances)


_WRITING = _writing()


def _two_sided(z: float) -> float:
    return erfc(abs(z) / sqrt(2))


def infer_encoding(value: str) -> str | None:
    """The narrowest alphabet that holds ``value``; None without both letters and digits."""
    if not (re.search("[0-9]", value) and re.search("[A-Za-z]", value)):
        return None
    plain = value.rstrip("=").replace("-", "+").replace("_", "/")
    small = plain.lower() if plain.isupper() else plain
    forms = {"hex": small, "base36": small}
    return next((name for name, alphabet in ALPHABETS.items() if not set(forms.get(name, plain)) - set(alphabet)), None)


def randomness(value: str, encoding: str) -> float:
    """Smallest chance, over the three tests, that random characters look like ``value``."""
    alphabet = ALPHABETS[encoding]
    plain = value.rstrip("=").replace("-", "+").replace("_", "/")
    x = np.array([alphabet.index(c) for c in (plain.lower() if encoding in ("hex", "base36") else plain)], float)
    n, k = len(x), len(alphabet)
    counts = np.bincount(x.astype(int), minlength=k)
    chi, df = float(((counts - n / k) ** 2).sum() * k / n), k - 1
    uneven = ((chi / df) ** (1 / 3) - (1 - 2 / (9 * df))) / sqrt(2 / (9 * df))
    high = x >= k / 2
    a, b = int(high.sum()), int(n - high.sum())
    if not a or not b or not x.std():
        return 0.0
    runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * a * b / n
    spread = sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
    centred = x - x.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / (centred**2).sum()) * sqrt(n)
    return min(erfc(uneven / sqrt(2)) / 2, _two_sided((runs - mean) / spread), _two_sided(serial + 1 / sqrt(n)))


def writing_chance(value: str, encoding: str) -> float:
    """Bound on the chance that ordinary writing looks as much like random characters as ``value``.

    Under writing, a string is t times as likely to be random with a chance of 1 / t at most (Markov's
    inequality).  Random strings are in any of the alphabets with the same chance.
    """
    codes = np.frombuffer(value.rstrip("=").encode("ascii"), np.uint8)
    random = -(len(codes) - 1) * log(len(ALPHABETS[encoding])) - log(len(ALPHABETS))
    return exp(min(0.0, float(_WRITING[codes[:-1], codes[1:]].sum()) - random))


def random_strings(found: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Spans among (start, end, value) that pass as random, false reports bounded over all of them."""
    tested = []
    for start, end, value in found:
        encoding = infer_encoding(value) if len(value) >= MIN_RANDOM else None
        if encoding:
            tested.append((writing_chance(value, encoding), start, end, value, encoding))
    tested.sort()
    passed = max((i for i, t in enumerate(tested, 1) if t[0] <= FALSE_SHARE * i / len(tested)), default=0)
    return [(start, end) for _, start, end, value, encoding in tested[:passed] if randomness(value, encoding) >= CHANCE]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of a text in code points, by start, then in the order of :data:`KINDS`."""
    spans, lowered = [], text.lower()
    if any(name in lowered for name in _NAMES):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_MIN]
    long = [(m.start(), m.end(), m[0]) for m in _LONG.finditer(text)]
    for start, _, value in long:
        spans += [("access", start + m.start(), start + m.end()) for m in _ACCESS.finditer(value) if len(m[0]) >= ACCESS_MIN]
        spans += [("hex", start + m.start(), start + m.end()) for m in _HEX.finditer(value)]
    known = list(spans)
    values = [(start + m.start(), start + m.end(), m[0]) for start, _, value in long for m in _VALUE.finditer(value)]
    for start, end in random_strings(values):
        if not any(a < end and start < b for _, a, b in known):
            spans.append(("random", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _suspects(texts: pa.Array) -> np.ndarray:
    """Texts with a long run of key characters or an assignment sign; no other text has a secret."""
    data, offsets = text_buffer(texts)
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    breaks = np.flatnonzero(np.append(~_IN_LONG[data], True) | edges)
    wide = breaks[1:][np.diff(breaks) >= 16] - 1
    signs = np.flatnonzero((data == ord("=")) | (data == ord(":")))
    found = np.zeros(len(texts), bool)
    found[np.searchsorted(offsets, np.concatenate([wide, signs]), side="right") - 1] = True
    return found


SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def secret_spans(text: str | Column) -> Column:
    """Secrets of each text as an array of (kind, start, end); NULL and empty texts have none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(texts: pa.Array) -> pa.Array:
        found = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(_suspects(texts)).tolist():
            found[i] = [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(texts[i].as_py())]
        return pa.array(found, kind)

    def run(texts: pa.Array) -> pa.Array:
        return map_texts(scan, texts, kind)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, SPANS_TYPE)(text)


def mask_secrets(text: str | Column, mask: str = "[SECRET]") -> Column:
    """Each text with its secrets, overlapping ones together, replaced by ``mask``; NULL stays NULL."""

    def clean(value: str) -> str:
        parts, done = [], 0
        for _, start, end in find_secrets(value):
            if start >= done:
                parts += [value[done:start], mask]
            done = max(done, end)
        return "".join([*parts, value[done:]])

    def scan(texts: pa.Array) -> pa.Array:
        suspects = _suspects(texts)
        return pa.array([clean(t) if s and t else t for t, s in zip(texts.to_pylist(), suspects)], pa.string())

    def run(texts: pa.Array) -> pa.Array:
        return map_texts(scan, texts, pa.string())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by format, a digest of those found by format, and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = docs.select("doc_id", secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    by_format = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listed(by_format), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
    )
