"""SQL fragments for the DuckDB reference queries that test the Spark plans.

The reference queries state, independently of the Spark code, what a query
returns.  These helpers spell the three shared rules in DuckDB's dialect:
folding text, parsing day/month/year dates and the exact loss percentage.
"""

from __future__ import annotations

DMY = r"'^ *(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}\z)'"


def fold(x: str) -> str:
    """Lower case with accents stripped."""
    return f"strip_accents(lower({x}))"


def dmy(x: str) -> str:
    """Day/month/year text to DATE; NULL unless it parses."""
    y = f"regexp_extract({x}, {DMY}, 3)"
    year = (
        f"CASE WHEN length({y}) = 4 THEN CAST({y} AS INTEGER) "
        f"WHEN CAST({y} AS INTEGER) >= 70 THEN 1900 + CAST({y} AS INTEGER) "
        f"ELSE 2000 + CAST({y} AS INTEGER) END"
    )
    month = f"CAST(regexp_extract({x}, {DMY}, 2) AS INTEGER)"
    day = f"CAST(regexp_extract({x}, {DMY}, 1) AS INTEGER)"
    return f"(CASE WHEN regexp_matches({x}, {DMY}) THEN try(make_date({year}, {month}, {day})) END)"


def pct(w: str, a: str) -> str:
    """100 x w / a rounded half-up to 6 decimals, exact, as DECIMAL(24,6)."""
    wc = f"CAST(round({w} * 100) AS HUGEINT)"
    ac = f"CAST(round({a} * 100) AS HUGEINT)"
    q = f"((abs({wc}) * 200000000 + abs({ac})) // (2 * abs({ac})))"
    sign = f"(CASE WHEN ({wc} < 0) <> ({ac} < 0) AND {wc} <> 0 THEN -1 ELSE 1 END)"
    return f"(CASE WHEN {ac} <> 0 THEN CAST({sign} * CAST({q} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(24,6)) END)"


def fee(opened: str, cutoff: str = "2021-05-15") -> str:
    return f"(CASE WHEN {opened} >= DATE '{cutoff}' THEN 75.00 ELSE 50.00 END)::DECIMAL(15,2)"
