"""Cleaning and enrichment steps.

Each step is a pure ``DataFrame -> DataFrame`` function that keeps every input
row and adds derived columns, the way the portfolio tables are rebuilt from
their loaded form:

* :func:`clean_loans` -- parsed drawdown and write-off dates and the fee tier;
* :func:`clean_companies` -- the tax ID without stray quotes and spaces;
* :func:`borrower_flags` / :func:`borrower_totals` -- one summary row per
  borrower, the building block that lets person-level reports join loans
  without fanning out;
* :func:`client_status` -- BLOQUEADO / ACTIVO / INACTIVO per person;
* :func:`prepare_issuers` -- the issuer table with its default entity type.

Row-level steps are projections (no shuffle).  The borrower summaries are one
hash aggregation on ``person_id`` with map-side partial aggregation, so a
borrower holding a third of all drawdowns is pre-aggregated in every task
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.functions.dates import parse_dmy
from cartera.functions.money import AMOUNT_TYPE, SUM_TYPE
from cartera.functions.predicates import NO_WRITEOFF_DATE, written_off_by_amount
from cartera.operators.relational import add_default_column
from cartera.plans import duck
from cartera.sources.schemas import DEFAULT_ENTITY_TYPE

# Drawdowns opened on or after this day pay the higher fee.
FEE_CUTOFF = dt.date(2021, 5, 15)
FEE_BEFORE = Decimal("50.00")
FEE_AFTER = Decimal("75.00")

BLOCKED, ACTIVE, INACTIVE = "BLOQUEADO", "ACTIVO", "INACTIVO"


def fee_column(opened_date, cutoff=FEE_CUTOFF, before=FEE_BEFORE, after=FEE_AFTER):
    """Fee tier of a drawdown: ``after`` from the cutoff on, else ``before`` (also for NULL)."""
    return F.when(opened_date >= F.lit(cutoff), F.lit(after)).otherwise(F.lit(before)).cast(AMOUNT_TYPE)


def clean_opened_date(loans: DataFrame) -> DataFrame:
    """Add ``opened_date`` parsed from ``opened_raw``; NULL when it does not parse."""
    return loans.withColumn("opened_date", parse_dmy("opened_raw"))


def clean_writeoff_date(loans: DataFrame, default: dt.date = NO_WRITEOFF_DATE) -> DataFrame:
    """Add ``writeoff_date``: the parsed write-off date, or ``default`` if NULL, empty or invalid."""
    return loans.withColumn("writeoff_date", F.coalesce(parse_dmy("writeoff_raw"), F.lit(default)))


def assign_fee(loans: DataFrame, cutoff: dt.date = FEE_CUTOFF, before: Decimal = FEE_BEFORE,
               after: Decimal = FEE_AFTER) -> DataFrame:
    """Add ``fee`` from ``opened_date``: ``after`` from the cutoff on, else ``before``."""
    return loans.withColumn("fee", fee_column(F.col("opened_date"), cutoff, before, after))


def clean_loans(
    loans: DataFrame,
    cutoff: dt.date = FEE_CUTOFF,
    fee_before: Decimal = FEE_BEFORE,
    fee_after: Decimal = FEE_AFTER,
    default_writeoff_date: dt.date = NO_WRITEOFF_DATE,
) -> DataFrame:
    """Add ``opened_date``, ``writeoff_date`` and ``fee`` to every drawdown."""
    dated = clean_writeoff_date(clean_opened_date(loans), default_writeoff_date)
    return assign_fee(dated, cutoff, fee_before, fee_after)


def clean_companies(companies: DataFrame) -> DataFrame:
    """Add ``tax_id``: ``tax_id_raw`` without double quotes and spaces."""
    return companies.select("*", F.translate("tax_id_raw", '" ', "").alias("tax_id"))


def prepare_issuers(issuers: DataFrame, entity_type: str = DEFAULT_ENTITY_TYPE) -> DataFrame:
    """Add ``entity_type`` with the default value on every row."""
    return add_default_column(issuers, "entity_type", "string", entity_type)


def borrower_flags(loans: DataFrame) -> DataFrame:
    """Per borrower: 1 if any drawdown was written off (by amount), and the drawdown count."""
    return loans.groupBy("person_id").agg(
        F.max(written_off_by_amount().cast("int")).alias("has_writeoff"),
        F.count(F.lit(1)).alias("n_loans"),
    )


def borrower_totals(loans: DataFrame) -> DataFrame:
    """Per borrower: drawdowns, amount lent and amount written off (NULL as 0)."""
    return loans.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.sum("amount").cast(SUM_TYPE).alias("total_amount"),
        F.coalesce(F.sum("writeoff_amount"), F.lit(0)).cast(SUM_TYPE).alias("total_writeoff"),
    )


def status_from_flags(has_writeoff, has_loan):
    """BLOQUEADO if written off, else ACTIVO if borrowed, else INACTIVO."""
    return (
        F.when(has_writeoff == 1, F.lit(BLOCKED)).when(has_loan, F.lit(ACTIVE)).otherwise(F.lit(INACTIVE))
    )


def with_status(persons: DataFrame, flags: DataFrame) -> DataFrame:
    """Persons rows with ``status``, given per-borrower ``has_writeoff`` flags.

    ``flags`` holds one row per ``person_id``, so the left join keeps the row
    count; a NULL ID matches nothing and is INACTIVO.
    """
    f = flags.select(F.col("person_id").alias("_pid"), F.col("has_writeoff").alias("_wo"))
    joined = persons.join(f, persons["client_id"].cast("long") == f["_pid"], "left")
    return joined.select(
        *[persons[c] for c in persons.columns],
        status_from_flags(F.col("_wo"), F.col("_pid").isNotNull()).alias("status"),
    )


def client_status(persons: DataFrame, loans: DataFrame) -> DataFrame:
    """Every persons row with its status derived from the drawdowns."""
    return with_status(persons, borrower_flags(loans))


def status_history(persons: DataFrame, loans: DataFrame, default: dt.date = NO_WRITEOFF_DATE) -> DataFrame:
    """Per registered person ID: the status and the days it moved INACTIVO, ACTIVO, BLOQUEADO.

    ``active_since`` is the earliest drawdown date that parses; ``blocked_since``
    the earliest real write-off date among the drawdowns written off by amount
    (``default`` marks no date).  Either is NULL when no such date exists, so a
    BLOQUEADO person may carry no ``blocked_since``.  Drawdowns are reduced to
    one row per borrower first: count, max and min combine map-side, so a
    borrower holding a third of all drawdowns costs one partial row per task.
    Only that summary meets the distinct register IDs (NULL IDs name no one).
    """
    written_off = written_off_by_amount()
    closed = parse_dmy("writeoff_raw")
    summary = loans.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(written_off.cast("int")).alias("_wo"),
        F.min(parse_dmy("opened_raw")).alias("active_since"),
        F.min(F.when(written_off & (closed != F.lit(default)), closed)).alias("blocked_since"),
    )
    ids = persons.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    joined = ids.join(summary, ids["client_id"].cast("long") == summary["person_id"], "left")
    return joined.select(
        "client_id",
        status_from_flags(F.col("_wo"), F.col("person_id").isNotNull()).alias("status"),
        "active_since",
        "blocked_since",
        F.coalesce(F.col("_n"), F.lit(0)).alias("n_loans"),
    )


CLEAN_LOANS_SQL = f"""
SELECT group_code, person_id, opened_raw, amount, writeoff_raw, writeoff_amount,
       {duck.dmy('opened_raw')} AS opened_date,
       coalesce({duck.dmy('writeoff_raw')}, DATE '2000-01-01') AS writeoff_date,
       {duck.fee(duck.dmy('opened_raw'))} AS fee
FROM loans
"""

CLEAN_COMPANIES_SQL = """
SELECT group_code, company_status, company_name, tax_id_raw,
       replace(replace(tax_id_raw, '"', ''), ' ', '') AS tax_id
FROM companies
"""

PREPARE_ISSUERS_SQL = """
SELECT entity, legal_name, rating_sp, rating_md, rating_ft, rating_hr, 'Otro' AS entity_type
FROM issuers
"""

BORROWER_FLAGS_SQL = """
SELECT person_id,
       CAST(max(CASE WHEN writeoff_amount > 0 THEN 1 ELSE 0 END) AS INTEGER) AS has_writeoff,
       CAST(count(*) AS BIGINT) AS n_loans
FROM loans GROUP BY person_id
"""

BORROWER_TOTALS_SQL = """
SELECT person_id, CAST(count(*) AS BIGINT) AS n_loans,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
       CAST(coalesce(sum(writeoff_amount), 0) AS DECIMAL(25,2)) AS total_writeoff
FROM loans GROUP BY person_id
"""

CLIENT_STATUS_SQL = """
WITH f AS (
  SELECT person_id, max(CASE WHEN writeoff_amount > 0 THEN 1 ELSE 0 END) AS wo FROM loans GROUP BY person_id
)
SELECT p.client_id, p.first_name, p.middle_name, p.paternal_surname, p.maternal_surname, p.city,
       CASE WHEN f.wo = 1 THEN 'BLOQUEADO' WHEN f.person_id IS NOT NULL THEN 'ACTIVO' ELSE 'INACTIVO' END AS status
FROM persons p LEFT JOIN f ON CAST(p.client_id AS BIGINT) = f.person_id
"""

STATUS_HISTORY_SQL = f"""
WITH f AS (
  SELECT person_id, count(*) AS n, max(CASE WHEN writeoff_amount > 0 THEN 1 ELSE 0 END) AS wo,
         min({duck.dmy('opened_raw')}) AS active_since,
         min(CASE WHEN writeoff_amount > 0 AND {duck.dmy('writeoff_raw')} <> DATE '2000-01-01'
                  THEN {duck.dmy('writeoff_raw')} END) AS blocked_since
  FROM loans GROUP BY person_id
), ids AS (SELECT DISTINCT client_id FROM persons WHERE client_id IS NOT NULL)
SELECT ids.client_id,
       CASE WHEN f.wo = 1 THEN 'BLOQUEADO' WHEN f.person_id IS NOT NULL THEN 'ACTIVO' ELSE 'INACTIVO' END AS status,
       f.active_since, f.blocked_since, CAST(coalesce(f.n, 0) AS BIGINT) AS n_loans
FROM ids LEFT JOIN f ON CAST(ids.client_id AS BIGINT) = f.person_id
"""

CURRENT_CLIENT_STATUS_SQL = """
WITH f AS (
  SELECT person_id, max(CASE WHEN writeoff_amount > 0 THEN 1 ELSE 0 END) AS wo FROM loans GROUP BY person_id
), ids AS (SELECT DISTINCT client_id FROM persons WHERE client_id IS NOT NULL)
SELECT ids.client_id,
       CASE WHEN f.wo = 1 THEN 'BLOQUEADO' WHEN f.person_id IS NOT NULL THEN 'ACTIVO' ELSE 'INACTIVO' END AS status
FROM ids LEFT JOIN f ON CAST(ids.client_id AS BIGINT) = f.person_id
"""
