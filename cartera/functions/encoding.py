"""Decoding delivered bytes.

Client, company and issuer files are Windows-1252.  Spark decodes
``ISO-8859-1`` natively, which maps every byte to the code point of the same
value; Windows-1252 differs only in bytes 0x80-0x9F, so one ``translate``
finishes the job.  The five bytes Windows-1252 leaves undefined keep the code
point of the same value.

UTF-8 text is read leniently: a malformed byte sequence becomes U+FFFD
(the replacement character) instead of failing the job.  This also keeps a
plan safe when Catalyst evaluates the decoding of a line before the filter
that selects its feed, as subexpression elimination may do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c1_table() -> tuple[str, str]:
    """Bytes 0x80-0x9F as ISO-8859-1 characters and as Windows-1252 characters."""
    latin1, cp1252 = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        latin1.append(chr(b))
        cp1252.append(ch)
    return "".join(latin1), "".join(cp1252)


C1_LATIN1, C1_CP1252 = _c1_table()


def decode_bytes(c: Column | str, charset: str) -> Column:
    """Decode a binary column; ``windows-1252`` is handled via ISO-8859-1."""
    col = F.col(c) if isinstance(c, str) else c
    if charset.lower() in ("windows-1252", "cp1252"):
        return F.translate(F.decode(col, "ISO-8859-1"), C1_LATIN1, C1_CP1252)
    if charset.lower() in ("utf-8", "utf8"):
        return F.make_valid_utf8(col.cast("string"))
    return F.decode(col, charset)
