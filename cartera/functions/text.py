"""Case- and accent-insensitive text handling.

The portfolio's text is hand-typed: ``Martínez``, ``MARTINEZ`` and ``martinez``
name the same surname, ``León`` and ``LEON`` the same city.  Every text
comparison, grouping key, join key and sort key in this package goes through
:func:`fold`, so that one rule decides which spellings are equal:

* lower case,
* accents removed from Latin letters (``ñ`` becomes ``n``),
* everything else kept as is -- spaces count, so ``'LEON '`` differs from
  ``'LEON'``.

``fold`` is a ``lower`` followed by one ``translate``: both are built-in,
code-generated JVM expressions, so folding never leaves whole-stage codegen.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Lower-case Latin letters that decompose into an ASCII letter plus accents.

    Built from the Unicode decomposition of the Latin-1 Supplement, Latin
    Extended-A/B and Latin Extended Additional blocks (about 250 letters), so
    the table follows a rule instead of a hand-written list.
    """
    accented, plain = [], []
    code_points = list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00))
    for cp in code_points:
        ch = chr(cp)
        if ch != ch.lower():
            continue
        parts = unicodedata.normalize("NFD", ch)
        base, marks = parts[0], parts[1:]
        if marks and base.isascii() and base.isalpha() and all(unicodedata.combining(m) for m in marks):
            accented.append(ch)
            plain.append(base)
    return "".join(accented), "".join(plain)


ACCENTED, PLAIN = _accent_table()
# Accents stored as characters of their own, after their letter.
COMBINING = "".join(map(chr, range(0x0300, 0x0370)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Folded form of a text column: lower case, Latin accents removed."""
    return F.translate(F.lower(_col(c)), ACCENTED + COMBINING, PLAIN)


def fold_text(value: str | None) -> str | None:
    """The same folding applied to a Python string (for parameters)."""
    if value is None:
        return None
    lowered = value.lower()
    return lowered.translate(str.maketrans(ACCENTED, PLAIN, COMBINING))


def folded_equals(c: Column | str, value: str) -> Column:
    """``c`` equals ``value`` once both are folded; NULL never matches."""
    return fold(c) == F.lit(fold_text(value))


def folded_startswith(c: Column | str, value: str) -> Column:
    """``c`` starts with ``value`` once both are folded; NULL never matches."""
    return fold(c).startswith(fold_text(value))


def folded_contains(c: Column | str, value: str) -> Column:
    """``c`` contains ``value`` once both are folded; NULL never matches."""
    return fold(c).contains(fold_text(value))


def label(c: Column | str) -> Column:
    """Display label of a folded group: its smallest original spelling.

    ``min`` on strings compares UTF-8 bytes, which is code-point order.
    """
    return F.min(_col(c))
