"""Hand-built cases of the age reports, the flat table, ratings, pseudonyms and client screening."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cartera import jobs
from cartera.functions.text import fold_text
from cartera.plans import mart, pseudonyms, quality, ratings, screening, vintages
from tests.test_edge_cases import COMPANY_SCHEMA, LOAN_SCHEMA, PERSON_SCHEMA


def loans(spark, *rows: tuple):
    """Made-up drawdowns: person, date, amount, write-off date, write-off amount."""
    full = [("G1", p, o, D(a), c, None if w is None else D(w)) for p, o, a, c, w in rows]
    return spark.createDataFrame(full, LOAN_SCHEMA)



def test_loss_curve_adds_up_by_age(spark):
    frame = loans(
        spark, (1, "05/01/2022", "100", "10/03/2022", "30"), (1, "05/01/2022", "100", "10/03/2022", "30"), (2, "31/01/2022", "200", "01/12/2021", "5"),
        (3, "1/1/22", "0", "01/01/2000", "7"), (4, "sin fecha", "0", "10/03/2022", "4"), (5, "02/02/2022", "50", None, None),
    )
    rows = [tuple(r)[:5] + (r.cum_loss_pct,) for r in vintages.vintage_loss_curve(frame).orderBy(F.asc_nulls_last("vintage"), F.asc_nulls_last("age")).collect()]
    jan, feb = dt.date(2022, 1, 1), dt.date(2022, 2, 1)
    assert rows == [
        (jan, -1, D("5.00"), D("5.00"), D("400.00"), D("1.250000")), (jan, 0, D("0.00"), D("5.00"), D("400.00"), D("1.250000")),
        (jan, 2, D("60.00"), D("65.00"), D("400.00"), D("16.250000")), (jan, None, D("7.00"), D("72.00"), D("400.00"), D("18.000000")),
        (feb, 0, D("0.00"), D("0.00"), D("50.00"), D("0.000000")),
        (None, 0, D("0.00"), D("0.00"), D("0.00"), None), (None, None, D("4.00"), D("4.00"), D("0.00"), None),
    ]


def test_retention_counts_borrowers_once_a_month(spark):
    frame = loans(spark, (1, "05/01/2022", "10", None, None), (1, "06/01/2022", "20", None, None), (2, "07/01/2022", "1", None, None),
                  (1, "01/12/2022", "5", None, None), (1, "01/12/2022", "5", None, None), (3, "nunca", "9", None, None))
    rows = [tuple(r) for r in vintages.borrower_retention(frame).orderBy("months_since").collect()]
    jan = dt.date(2022, 1, 1)
    assert rows == [(jan, 0, 2, D("31.00"), D("100.000000")), (jan, 11, 1, D("10.00"), D("50.000000"))]


def test_forecast_adds_the_shares_still_to_come(spark):
    frame = loans(spark, (1, "01/01/2022", "100", "01/02/2022", "10"), (2, "01/02/2022", "300", "01/04/2022", "30"),
                  (3, "01/03/2022", "100", "01/05/2022", "99"), (4, "", "7", "x", "3"))
    rows = {r.vintage: r for r in vintages.loss_forecast(frame, dt.date(2022, 4, 15)).collect()}
    # Known by then: 10 of 500 lost at age 1, 30 of 400 at age 2; the loss of May is not dated yet but counts.
    assert rows[dt.date(2022, 3, 1)].expected_writeoff == pytest.approx(99 + 100 * 30 / 400)
    assert rows[dt.date(2022, 1, 1)].expected_writeoff == pytest.approx(10)
    assert (rows[None].writeoff, rows[None].expected_writeoff) == (D("3.00"), None)


def test_statuses_change_in_the_right_month(spark):
    frame = loans(spark, (1, "05/01/2022", "10", "05/03/2022", "1"), (2, "05/02/2022", "10", "01/01/2000", "1"), (3, "x", "10", None, None),
                  (9, "05/02/2022", "10", "05/04/2022", "2"), (4, "01/04/2022", "1", None, None), (5, "01/04/2022", "1", "01/02/2022", "1"))
    persons = spark.createDataFrame([(i, "A", None, "B", None, "C") for i in (1, 1, 2, 3, 4, 5, 6, None)], PERSON_SCHEMA)
    rows = [tuple(r) for r in vintages.status_by_month(persons, frame).orderBy("month").collect()]
    assert rows == [(dt.date(2022, 1, 1), 4, 2, 0), (dt.date(2022, 2, 1), 2, 2, 2), (dt.date(2022, 3, 1), 2, 1, 3), (dt.date(2022, 4, 1), 1, 2, 3)]


def test_reports_on_no_drawdowns(spark):
    persons = spark.createDataFrame([(1, "A", None, "B", None, "C")], PERSON_SCHEMA)
    nothing = spark.createDataFrame([], LOAN_SCHEMA)
    for frame in (vintages.vintage_loss_curve(nothing), vintages.borrower_retention(nothing), vintages.loss_forecast(nothing),
                  vintages.status_by_month(persons, nothing), quality.drawdowns_after_writeoff(nothing)):
        assert frame.collect() == []


def test_only_drawdowns_after_the_first_writeoff_are_listed(spark):
    frame = loans(spark, (1, "05/01/2022", "10", "05/03/2022", "1"), (1, "05/03/2022", "11", None, None), (1, "06/03/2022", "12", "", None),
                  (1, "06/03/2022", "12", "", None), (1, "01/02/2023", "13", "05/05/2022", "1"), (2, "06/03/2022", "14", "01/01/2022", "0"),
                  (3, "06/03/2022", "15", "01/01/2000", "9"), (1, "nunca", "16", None, None))
    rows = sorted(r.amount for r in quality.drawdowns_after_writeoff(frame).collect())
    assert rows == [D("12.00"), D("12.00"), D("13.00")]


def test_mart_keeps_every_drawdown_once(spark):
    frame = spark.createDataFrame(
        [("g1", 1, "05/01/2022", D("10.00"), None, D("2.00")), ("G1", 1, "x", D("5.00"), None, None), ("G1 ", 2, "x", D("7.00"), None, None),
         ("G2", 8, "x", D("1.00"), None, None), ("G1", 1, "x", D("5.00"), None, None)], LOAN_SCHEMA)
    persons = spark.createDataFrame([(1, "A", None, "Ruiz", None, "LEON"), (1, "A", None, "Ruiz", "Soto", "León"), (2, "B", None, "Mora", None, ""), (None, "C", None, "X", None, "Y")], PERSON_SCHEMA)
    companies = spark.createDataFrame([("G1", "Activo", "Uno", None), ("g1", None, None, None), (None, "Activo", "Nadie", None)], COMPANY_SCHEMA)
    rows = mart.drawdown_mart(frame, persons, companies).orderBy("amount", "opened_raw").collect()
    assert [r.amount for r in rows] == [D("1.00"), D("5.00"), D("5.00"), D("7.00"), D("10.00")]
    assert [r.status for r in rows] == [None, "BLOQUEADO", "BLOQUEADO", "ACTIVO", "BLOQUEADO"]
    assert [r.known_company for r in rows] == [False, True, True, False, True]
    assert {(r.paternal_surname, r.maternal_surname, r.city) for r in rows if r.person_id == 1} == {("Ruiz", "Soto", "León")}
    assert {r.company_name for r in rows} == {None, "Uno"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mart_on_stored_tables(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    out, stored = jobs.drawdown_mart(spark, data_dir), jobs.scan_table(spark, data_dir)
    total = lambda df: df.agg(F.count("*"), F.sum("amount"), F.sum(F.xxhash64(*stored.columns).cast("decimal(38,0)"))).first()
    assert total(out) == total(stored)
    statuses = {r.client_id: r.status for r in jobs.client_status(spark, data_dir).collect() if r.client_id is not None}
    assert all(statuses.get(r.person_id) == r.status and (r.person_id in statuses) == r.registered for r in out.collect())


def test_every_notation_has_its_level(spark):
    letters = "AAA AA+ AA AA- A+ A A- BBB+ BBB BBB- BB+ BB BB- B+ B B- CCC+ CCC CCC- CC C D".split()
    numbers = "Aaa Aa1 Aa2 Aa3 A1 A2 A3 Baa1 Baa2 Baa3 Ba1 Ba2 Ba3 B1 B2 B3 Caa1 Caa2 Caa3 Ca".split()
    want = {g: i for i, g in enumerate(letters, 1)} | {g: i for i, g in enumerate(numbers, 1)}
    forms = {f.format(g): i for g, i in want.items() for f in ("{}", "mx{}", "HR {}", "{} (mex)", "{}.mx", " MX {} ", "hr{}.MX")}
    bad = ["", " ", "NA", "N/A", "Retirada", "AAAA", "AA++", "A4", "mx", "(mex)", "AA(mex)x", "AA\n", "D-", "xAA", "AA1+", None]
    rows = spark.createDataFrame([(t,) for t in [*forms, *bad]], "t string").select("t", ratings.rating_level("t").alias("level")).collect()
    assert {r.t: r.level for r in rows} == forms | dict.fromkeys(bad)


def test_person_keys_are_hmacs_and_join(spark, data_root, scratch):
    secret = "made up for this test, and longer than one block of the hash, so that it is hashed itself"
    for own in (secret, "short"):
        row = spark.createDataFrame([(123,), (None,)], "id int").select(pseudonyms.person_key("id", own).alias("key")).collect()
        assert [r.key for r in row] == [hmac.new(own.encode(), b"123", hashlib.sha256).hexdigest(), None]
    with pytest.raises(ValueError):
        pseudonyms.person_key("id", "")
    data_dir = f"{data_root}/odd"
    drawdowns = jobs.pseudonymized_portfolio(spark, data_dir, secret, f"{scratch}/out")
    clients = spark.read.parquet(f"{scratch}/out/clients")
    assert clients.columns == ["person_key", "city", "status"]
    plain, persons = jobs.scan_table(spark, data_dir), jobs.client_status(spark, data_dir)
    joined = plain.join(persons, F.col("person_id") == F.col("client_id")).groupBy("status").agg(F.count("*"), F.sum("amount"))
    assert sorted(drawdowns.join(clients, "person_key").groupBy("status").agg(F.count("*"), F.sum("amount")).collect()) == sorted(joined.collect())
    assert clients.count() == persons.count() and drawdowns.count() == plain.count()


def reduced(*parts: str | None) -> str:
    return "".join(c for c in fold_text("".join(p or "" for p in parts)) if "a" <= c <= "z")


def one_letter_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or not a or not b:
        return False
    short, long = sorted((a, b), key=len)
    at = next((i for i, c in enumerate(short) if c != long[i]), len(short))
    return short[at + (len(short) == len(long)) :] == long[at + 1 :]


def test_screening_equals_comparing_all_names(spark):
    # Made-up people; the second half differs from the first by a slip, a city or an ID.
    names = [("Ana", "María", "Ruiz", "Soto"), ("Ana", None, "Ruis", None), ("ANA", "MARIA", "RUIZ", "SOT"), ("Ána", "Marja", "Ruiz", "Soto"), ("", None, "", None),
             ("", None, "!", None), ("Li", None, "Wu", None), ("Li", None, "W", None), ("i", None, "Wu", None), ("Eva", None, "Ñu", None), ("eva", "n", "u", "")]
    people = [(i % 7 or None, *name, city) for i, (name, city) in enumerate([(n, c) for n in names for c in ("León", "LEON ", "Puebla")])]
    persons = spark.createDataFrame([(i, *rest) for i, *rest in people] * 2, PERSON_SCHEMA)
    clients = spark.createDataFrame([("f", k, 99 if k % 4 == 0 else i, *rest) for k, (i, *rest) in enumerate(people)], f"file_name string, line_no long, {PERSON_SCHEMA}")
    frame = loans(spark, *[(i, "x", "1", None, "1" if i % 2 else "0") for i in range(1, 7)])
    want = []
    for k, (i, *rest) in enumerate(people):
        own, (*name, city), found = 99 if k % 4 == 0 else i, rest, defaultdict(set)
        for other, *row in people:
            if other and other % 2 and other != own and one_letter_apart(reduced(*name), reduced(*row[:4])):
                found["all"].add(other)
                found["city"] |= {other} if reduced(row[4]) == reduced(city) else set()
        if found["all"]:
            want.append(("f", k, own, len(found["all"]), len(found["city"])))
    got = screening.client_screening(clients, persons, frame).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want and want


def test_screening_reads_delivered_clients(spark, sf001):
    rows = jobs.client_screening(spark, sf001)
    assert rows.columns == ["file_name", "line_no", "client_id", "n_matches", "n_same_city"]
    assert all(r.n_matches >= max(1, r.n_same_city) for r in rows.collect())


def test_forms_of_names_are_not_sent_to_every_executor(spark):
    names = spark.range(9).select(F.translate(F.concat(F.lit("ana"), "id"), "012345678", "bcdefghij").alias("name"))
    pairs = screening.similar_names(names, names)
    assert pairs.count() == 81
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
