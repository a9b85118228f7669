"""Lenient day/month/year date parsing.

Dates arrive as hand-typed text: ``05/03/2021``, ``5/3/2021``, ``05/03/21``,
`` 05/03/2021`` or ``05/03/2021 aprox``.  A text parses when it has optional
leading spaces, a 1-2 digit day, ``/``, a 1-2 digit month, ``/`` and then
either four digits (anything after them is ignored) or exactly two digits
(70-99 mean 19xx, the rest 20xx).  Any other text, and impossible dates such
as ``31/02/2022`` or ``00/00/0000``, give NULL.

Everything is built from ``regexp_extract`` and ``try_to_date``; no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day, month, then a four-digit year (trailing text ignored) or a two-digit year
# that ends the text.
DMY_PATTERN = r"^ *(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}\z)"

# Two-digit years from this value up belong to the 1900s, below it to the 2000s.
TWO_DIGIT_YEAR_PIVOT = 70


def parse_dmy(c: Column | str) -> Column:
    """Parse day/month/year text into a DATE; NULL when it does not parse.

    One regular expression finds the date at the start of the text; the
    matched part is then parsed by ``try_to_date``.  Two-digit years parse in
    2000-2099 and move back a century from the pivot on (a century keeps
    29 February valid or invalid alike for these years).
    """
    text = F.col(c) if isinstance(c, str) else c
    matched = F.ltrim(F.regexp_extract(text, DMY_PATTERN, 0))
    short = F.try_to_date(matched, "d/M/yy")
    short = F.when(F.year(short) >= 2000 + TWO_DIGIT_YEAR_PIVOT, F.add_months(short, -1200)).otherwise(short)
    return (
        F.when(F.length(matched) == 0, F.lit(None).cast("date"))
        .when(F.substring(matched, -3, 1) == "/", short)
        .otherwise(F.try_to_date(matched, "d/M/yyyy"))
    )


def month_name(month: Column | str) -> Column:
    """Full English month name (``September``) for a month number 1-12."""
    m = F.col(month) if isinstance(month, str) else month
    return F.date_format(F.make_date(F.lit(2000), m, F.lit(1)), "MMMM")
