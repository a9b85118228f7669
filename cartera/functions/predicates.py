"""The two meanings of "written off".

The portfolio uses two rules side by side:

* by amount: ``writeoff_amount > 0`` (status, counts and totals use this one);
* by amount or date: ``writeoff_amount > 0`` or a parsed write-off date other
  than the "no date" default (the surname write-off count uses this one).

A real write-off dated exactly on the default day looks like none; that is a
property of the data model, kept on purpose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartera.functions.dates import parse_dmy

# Write-off date given to drawdowns whose write-off text is NULL, empty or invalid.
NO_WRITEOFF_DATE = dt.date(2000, 1, 1)


def written_off_by_amount(writeoff_amount: Column | str = "writeoff_amount") -> Column:
    """True when the write-off amount is positive; NULL amounts count as false."""
    c = F.col(writeoff_amount) if isinstance(writeoff_amount, str) else writeoff_amount
    return F.coalesce(c > 0, F.lit(False))


def writeoff_date(writeoff_raw: Column | str = "writeoff_raw", default: dt.date = NO_WRITEOFF_DATE) -> Column:
    """Parsed write-off date, or ``default`` when NULL, empty or invalid."""
    return F.coalesce(parse_dmy(writeoff_raw), F.lit(default))


def written_off_by_amount_or_date(
    writeoff_amount: Column | str = "writeoff_amount",
    writeoff_raw: Column | str = "writeoff_raw",
    default: dt.date = NO_WRITEOFF_DATE,
) -> Column:
    """True when the amount is positive or a real write-off date is present."""
    return written_off_by_amount(writeoff_amount) | (writeoff_date(writeoff_raw, default) != F.lit(default))
