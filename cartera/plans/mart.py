"""One flat table of drawdowns with client and company details, for dashboards.

The register and the company list are reduced to one row per key before they meet the drawdowns, so
however often an ID or a code is listed, no drawdown is doubled and the amounts keep their total.  The
drawdowns are shuffled once, by borrower; adaptive execution splits a borrower with very many of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.functions.predicates import written_off_by_amount
from cartera.functions.text import fold
from cartera.plans.cleaning import clean_loans, status_from_flags


def one_row_per_key(rows: DataFrame, key: str, details: list[str]) -> DataFrame:
    """``details`` of one row for each value of ``key``, complete rows preferred; rows without a key are left out."""
    missing = sum((F.col(c).isNull().cast("int") for c in details), F.lit(0))
    chosen = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(missing.alias("missing"), *details)).alias("row"))
    return chosen.select(key, *[F.col(f"row.{c}").alias(c) for c in details])


def drawdown_mart(loans: DataFrame, persons: DataFrame, companies: DataFrame) -> DataFrame:
    """Every drawdown, cleaned, with its borrower's status, surnames and city and its company's name and status.

    ``registered`` and ``known_company`` tell whether there is any such row; without one the details are NULL.
    """
    blocked = loans.where(written_off_by_amount()).select(F.col("person_id").alias("_blocked")).distinct()
    people = one_row_per_key(persons.withColumn("_person", F.col("client_id").cast("long")), "_person",
                             ["paternal_surname", "maternal_surname", "city"])
    people = people.join(blocked, F.col("_person") == F.col("_blocked"), "left").withColumn(
        "status", status_from_flags(F.col("_blocked").isNotNull().cast("int"), F.lit(True))  # who is joined below has a drawdown
    )
    firms = one_row_per_key(companies.withColumn("_company", fold("group_code")), "_company", ["company_name", "company_status"])
    joined = (
        clean_loans(loans)
        .join(people, F.col("person_id") == F.col("_person"), "left")
        .join(firms, fold("group_code") == F.col("_company"), "left")
    )
    return joined.select(
        *loans.columns, "opened_date", "writeoff_date", "fee",
        F.col("_person").isNotNull().alias("registered"), "status", "paternal_surname", "maternal_surname", "city",
        F.col("_company").isNotNull().alias("known_company"), "company_name", "company_status",
    )
