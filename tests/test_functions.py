"""Edge cases of the shared expressions: folding, dates, money, fees, decoding."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, getcontext

from pyspark.sql import functions as F

from cartera.functions import fold, parse_dmy, percent
from cartera.functions.encoding import decode_bytes
from cartera.plans.cleaning import clean_companies, clean_loans


def test_fold_merges_case_and_accents_but_not_spaces(spark):
    df = spark.createDataFrame(
        [("Martínez",), ("MARTINEZ",), ("martinez",), ("Peña",), ("PENA",), ("LEON ",), ("LEON",), (None,)], "s string"
    )
    folded = [r[0] for r in df.select(fold("s")).collect()]
    assert folded[:3] == ["martinez"] * 3
    assert folded[3] == folded[4] == "pena"
    assert folded[5] != folded[6]
    assert folded[7] is None


def test_parse_dmy_accepts_lenient_forms_and_rejects_the_rest(spark):
    cases = {
        "05/03/2021": dt.date(2021, 3, 5),
        "5/3/2021": dt.date(2021, 3, 5),
        "05/03/21": dt.date(2021, 3, 5),
        "05/03/99": dt.date(1999, 3, 5),
        "05/03/70": dt.date(1970, 3, 5),
        "05/03/69": dt.date(2069, 3, 5),
        "  05/03/2021": dt.date(2021, 3, 5),
        "05/03/2021 12:00:00": dt.date(2021, 3, 5),
        "29/02/2024": dt.date(2024, 2, 29),
        "31/02/2021": None,
        "00/00/0000": None,
        "n/a": None,
        "": None,
        "2021-03-05": None,
        "03-05-2021": None,
        "05/03/202": None,
        "05/03/21 ": None,
        "20210305": None,
        "sin fecha": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_dmy("s").alias("d")).collect()}
    assert got == cases


def test_percent_is_exact_half_up_and_null_on_zero(spark):
    rows = [(Decimal("1.00"), Decimal("3.00")), (Decimal("1.00"), Decimal("0.00")), (Decimal("2.00"), Decimal("3.00"))]
    rnd = random.Random(7)
    for _ in range(2000):
        rows.append((Decimal(rnd.randint(0, 10**9)) / 100, Decimal(rnd.randint(1, 10**9)) / 100))
    df = spark.createDataFrame(rows, "w decimal(15,2), a decimal(15,2)")
    got = [r[0] for r in df.select(percent(F.col("w"), F.col("a"))).collect()]
    assert got[0] == Decimal("33.333333")
    assert got[1] is None
    assert got[2] == Decimal("66.666667")
    for (w, a), value in zip(rows[3:], got[3:]):
        expected = (w * 100 / a).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) if a else None
        assert value == expected, (w, a, value, expected)


def test_percent_on_large_sums_is_exact(spark):
    rnd = random.Random(11)
    rows = [(Decimal(rnd.randint(0, 10**20)) / 100, Decimal(rnd.randint(1, 10**21)) / 100) for _ in range(500)]
    df = spark.createDataFrame(rows, "w decimal(25,2), a decimal(25,2)")
    got = [r[0] for r in df.select(percent(F.col("w"), F.col("a"))).collect()]
    getcontext().prec = 60
    for (w, a), value in zip(rows, got):
        expected = (w * 100 / a).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        assert value == expected


def test_fee_tiers_and_writeoff_default(spark):
    loans = spark.createDataFrame(
        [
            ("G1", 1, "14/05/2021", Decimal("1.00"), None, None),
            ("G1", 1, "15/05/2021", Decimal("1.00"), "", None),
            ("G1", 1, "sin fecha", Decimal("1.00"), "31/02/2021", None),
            ("G1", 1, "15/05/2021", Decimal("1.00"), "01/06/2022", None),
        ],
        "group_code string, person_id long, opened_raw string, amount decimal(15,2), writeoff_raw string, "
        "writeoff_amount decimal(15,2)",
    )
    rows = clean_loans(loans).select("fee", "writeoff_date").collect()
    assert [r.fee for r in rows] == [Decimal("50.00"), Decimal("75.00"), Decimal("50.00"), Decimal("75.00")]
    assert [r.writeoff_date for r in rows] == [dt.date(2000, 1, 1)] * 3 + [dt.date(2022, 6, 1)]


def test_tax_id_cleaning_keeps_dashes_and_nulls(spark):
    companies = spark.createDataFrame(
        [("G1", "Activo", "A", '" ABC 010101 X1"'), ("G2", None, None, None), ("G3", None, None, "ELJ-840303-U07"),
         ("G4", None, None, "")],
        "group_code string, company_status string, company_name string, tax_id_raw string",
    )
    assert [r.tax_id for r in clean_companies(companies).collect()] == ["ABC010101X1", None, "ELJ-840303-U07", ""]


def test_windows_1252_decoding(spark):
    df = spark.createDataFrame([(bytearray(b"Pe\xf1a \x80 \x92 \x81"),)], "b binary")
    assert df.select(decode_bytes("b", "windows-1252")).first()[0] == "Peña € ’ \x81"
