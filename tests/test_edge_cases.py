"""Hand-built edge cases of the reports' stated semantics."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartera.operators.grouping import sum_by_folded
from cartera.plans import reports
from cartera.plans.cleaning import client_status

LOAN_SCHEMA = (
    "group_code string, person_id long, opened_raw string, amount decimal(15,2), writeoff_raw string, "
    "writeoff_amount decimal(15,2)"
)
PERSON_SCHEMA = (
    "client_id int, first_name string, middle_name string, paternal_surname string, maternal_surname string, "
    "city string"
)
COMPANY_SCHEMA = "group_code string, company_status string, company_name string, tax_id_raw string"


def D(x: str) -> Decimal:
    return Decimal(x)


@pytest.fixture()
def people(spark):
    # Made-up register rows.
    return spark.createDataFrame(
        [
            (1, "A", None, "Martínez", None, "LEON"),
            (2, "B", None, "MARTINEZ", "Soto", "León"),
            (3, "C", None, "martinez", None, "LEON "),
            (4, "D", None, "Ruiz", "GONZALEZ", "PUEBLA"),
            (4, "D", None, "Ruiz", "GONZALEZ", "PUEBLA"),
            (None, "E", None, "Ruiz", "González", "PUEBLA"),
            (5, "F", None, "RUÍZ", "gonzalez", "PUEBLA"),
        ],
        PERSON_SCHEMA,
    )


@pytest.fixture()
def drawdowns(spark):
    return spark.createDataFrame(
        [
            ("G1", 1, "01/09/2020", D("100.00"), "01/01/2000", D("0.00")),
            ("G1", 2, "01/09/2021", D("100.00"), "05/05/2022", D("0.00")),
            ("G2", 4, "10/09/2020", D("100.00"), None, None),
            ("G3", 5, "10/09/2020", D("0.00"), "", D("0.00")),
        ],
        LOAN_SCHEMA,
    )


def test_folded_group_is_labelled_by_smallest_spelling(people):
    grouped = sum_by_folded(people, ["paternal_surname"], {"n": F.count(F.lit(1))}).collect()
    labels = {r["paternal_surname"]: r["n"] for r in grouped}
    assert labels["MARTINEZ"] == 3
    # Ruiz and RUÍZ fold alike; "RUÍZ" is the smaller spelling by code point.
    assert labels["RUÍZ"] == 4 and "Ruiz" not in labels


def test_sentinel_date_is_no_writeoff_and_date_only_writeoff_counts(people, drawdowns):
    # Person 1: written off on the default day with amount 0 -> not counted.
    # Person 2: real write-off date with amount 0 -> counted, yet ACTIVO.
    assert reports.surname_writeoff_count(people, drawdowns, "Martinez").first()["n_written_off"] == 1
    statuses = {r["client_id"]: r["status"] for r in client_status(people, drawdowns).collect()}
    assert statuses[2] == "ACTIVO" and statuses[1] == "ACTIVO"


def test_repeated_id_repeats_its_drawdowns(spark, people, drawdowns):
    by_status = {r["status"]: r for r in reports.portfolio_by_status(people, drawdowns).collect()}
    active = by_status["ACTIVO"]
    # IDs 1, 2, 4, 5 borrowed; ID 4 is on two rows, so its 100.00 counts twice; ID 5 lent 0.00.
    assert active["n_clients"] == 4
    assert active["n_loans"] == 4
    assert active["total_amount"] == D("400.00")
    assert by_status["INACTIVO"]["n_clients"] == 1


def test_null_id_is_inactive_and_not_a_distinct_client(people, drawdowns):
    rows = client_status(people, drawdowns).collect()
    assert [r["status"] for r in rows if r["client_id"] is None] == ["INACTIVO"]
    assert len(rows) == 7


def test_zero_amount_loan_is_active_but_not_uptake(people, drawdowns):
    uptake = reports.surname_pair_uptake(people, drawdowns, "Ruiz", "GONZALEZ").collect()
    assert len(uptake) == 1
    row = uptake[0]
    assert (row["paternal_surname"], row["maternal_surname"]) == ("RUÍZ", "GONZALEZ")
    # Rows 4, 4, NULL and 5 match; only the two rows of ID 4 borrowed a non-zero total.
    assert row["n_clients"] == 4 and row["n_with_loans"] == 2


def test_months_merge_years_and_ties_break_by_name(spark, drawdowns):
    companies = spark.createDataFrame(
        [("G1", "Activo", "Beta", None), ("G2", "Activo", "Alfa", None), ("G3", "Activo", "Gama", None)],
        COMPANY_SCHEMA,
    )
    ranked = reports.top_companies_by_month(drawdowns, companies).collect()
    assert {r["month"] for r in ranked} == {9}
    assert [r["month_name"] for r in ranked] == ["September", "September"]
    # Beta earns fees in both Septembers (50.00 before the cutoff, 75.00 after);
    # Alfa and Gama tie at 50.00 and Alfa wins by name.
    assert [(r["company_name"], r["total_fee"], r["rank"]) for r in ranked] == [
        ("Beta", D("125.00"), 1),
        ("Alfa", D("50.00"), 2),
    ]


def test_lowest_loss_prefers_a_zero_amount(spark):
    loans = spark.createDataFrame(
        [("G1", 1, "x", D("0.00"), "", D("5.00")), ("G1", 2, "x", D("3.00"), "", D("1.00"))], LOAN_SCHEMA
    )
    first = reports.lowest_loss_loan(loans).first()
    assert first["amount"] == D("0.00") and first["loss_pct"] is None
    second = reports.lowest_loss_loan(loans.where("amount > 0")).first()
    assert second["loss_pct"] == D("33.333333")


def test_status_history_dates_each_move(spark, people):
    import datetime as dt

    from cartera.plans.cleaning import status_history

    # Made-up drawdowns: person 1 borrows twice and is written off twice (one
    # write-off undated, one on the no-date sentinel, one real), person 2 only
    # borrows, person 4 is written off with no usable date, 99 is unregistered.
    loans = spark.createDataFrame(
        [
            ("G1", 1, "15/03/2021", D("100.00"), "", D("0.00")),
            ("G1", 1, "02/01/2020", D("50.00"), "pendiente", D("10.00")),
            ("G1", 1, "sin fecha", D("50.00"), "01/01/2000", D("5.00")),
            ("G1", 1, "01/02/2021", D("50.00"), "30/06/2022", D("50.00")),
            ("G1", 1, "01/02/2021", D("50.00"), "01/01/2021", D("0.00")),
            ("G2", 2, "31/02/2021", D("10.00"), None, None),
            ("G2", 4, "5/6/21", D("10.00"), "N/A", D("10.00")),
            ("G3", 99, "01/01/2022", D("10.00"), "", D("0.00")),
        ],
        LOAN_SCHEMA,
    )
    got = {r["client_id"]: tuple(r)[1:] for r in status_history(people, loans).collect()}
    assert got == {
        1: ("BLOQUEADO", dt.date(2020, 1, 2), dt.date(2022, 6, 30), 5),
        2: ("ACTIVO", None, None, 1),
        3: ("INACTIVO", None, None, 0),
        4: ("BLOQUEADO", dt.date(2021, 6, 5), None, 1),
        5: ("INACTIVO", None, None, 0),
    }
