"""Portfolio reports.

Every report is a function of DataFrames returning a DataFrame, built from
Spark's own operators.  Three habits keep them cheap on a large portfolio:

* **Aggregate before joining.**  Drawdowns are summarised per borrower or per
  company code before they meet the person register or the company list, so
  joins see one row per key instead of one per drawdown, and a borrower or a
  company holding a third of all drawdowns is pre-aggregated map-side.
* **Fold once, label cheaply.**  Text keys are compared folded
  (:func:`cartera.functions.fold`) and labelled by their smallest spelling,
  merged after a hash aggregation by raw spelling.
* **Let adaptive execution choose join strategies.**  No side is broadcast by
  hint, but for the company list (a fixed master list) in :func:`status_matrix`;
  else Spark broadcasts it from its measured size, and adaptive execution re-plans joins and splits skewed
  partitions from runtime statistics.

Each report has a DuckDB reference query beside it (``*_SQL``) stating the
same result independently; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartera.functions.dates import month_name, parse_dmy
from cartera.functions.money import SUM_TYPE, percent
from cartera.functions.predicates import NO_WRITEOFF_DATE, written_off_by_amount, written_off_by_amount_or_date
from cartera.functions.text import fold, fold_text
from cartera.operators.grouping import (
    folded_key,
    folded_labels,
    join_labels,
    number_in_partition,
    sum_by_folded,
    top_n_per_group,
)
from cartera.plans import duck
from cartera.plans.cleaning import FEE_CUTOFF, borrower_flags, borrower_totals, fee_column, status_from_flags, with_status

LOAN_COLUMNS = ["group_code", "person_id", "opened_raw", "amount", "writeoff_raw", "writeoff_amount"]
PERSON_COLUMNS = ["client_id", "first_name", "middle_name", "paternal_surname", "maternal_surname", "city"]

# Default parameters of the surname reports.
SURNAME = "Martínez"
EITHER_PATERNAL, EITHER_MATERNAL = "Duran", "Alberto"
PAIR_PATERNAL, PAIR_MATERNAL = "Ruiz", "GONZALEZ"


def _person_key(persons: DataFrame) -> DataFrame:
    return persons.withColumn("_pid", F.col("client_id").cast("long"))


def _zero_sum():
    return F.lit(0).cast(SUM_TYPE)


# --------------------------------------------------------------------------
# Drawdown-only reports
# --------------------------------------------------------------------------


def lowest_loss_loan(loans: DataFrame, k: int = 1) -> DataFrame:
    """The written-off drawdown with the smallest loss percentage.

    A zero amount gives a NULL percentage, which sorts first.  Ties are broken
    by every drawdown column, so exact repeats may fill several places.
    """
    scored = loans.where(F.col("writeoff_amount") > 0).select(
        *LOAN_COLUMNS, percent(F.col("writeoff_amount"), F.col("amount")).alias("loss_pct")
    )
    order = [F.col("loss_pct").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in LOAN_COLUMNS]
    return scored.orderBy(*order).limit(k)


def loan_group_counts(loans: DataFrame) -> DataFrame:
    """Drawdowns carrying a company code, and distinct folded codes among them."""
    per_code = loans.where(F.col("group_code").isNotNull()).groupBy("group_code").agg(F.count(F.lit(1)).alias("n"))
    return per_code.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_loans"),
        F.countDistinct(fold("group_code")).alias("n_groups"),
    )


def monthly_drawdowns(loans: DataFrame, cutoff: dt.date = FEE_CUTOFF) -> DataFrame:
    """Per calendar year and month of drawdown: count, amount, fees and write-offs.

    Drawdowns are first summed per raw date text (a hash aggregation with no
    parsing); only the distinct texts -- a few thousand, however many
    drawdowns there are -- are then parsed.
    """
    per_text = loans.groupBy("opened_raw").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("a"),
        F.count_if(written_off_by_amount()).alias("w"),
    )
    opened = parse_dmy("opened_raw")
    return per_text.groupBy(F.year(opened).alias("year"), F.month(opened).alias("month")).agg(
        F.sum("n").cast("long").alias("n_loans"),
        F.sum("a").cast(SUM_TYPE).alias("total_amount"),
        F.sum(fee_column(opened, cutoff) * F.col("n")).cast(SUM_TYPE).alias("total_fee"),
        F.sum("w").cast("long").alias("n_writeoffs"),
    )


def writeoff_consistency(loans: DataFrame, default_date: dt.date = NO_WRITEOFF_DATE) -> DataFrame:
    """Drawdowns by agreement between a positive write-off amount and a real write-off date.

    Summed per raw write-off text first, so each distinct text is parsed once.
    """
    per_text = loans.groupBy("writeoff_raw", written_off_by_amount().alias("has_amount")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("writeoff_amount").alias("w")
    )
    has_date = F.coalesce(parse_dmy("writeoff_raw") != F.lit(default_date), F.lit(False))
    return per_text.groupBy("has_amount", has_date.alias("has_date")).agg(
        F.sum("n").cast("long").alias("n_loans"),
        F.coalesce(F.sum("w"), _zero_sum()).cast(SUM_TYPE).alias("total_writeoff"),
    )


def _date_class(raw: str):
    c = F.col(raw)
    return (
        F.when(c.isNull(), "null").when(c == "", "empty").when(parse_dmy(c).isNotNull(), "valid").otherwise("invalid")
    )


def date_quality(loans: DataFrame) -> DataFrame:
    """Drawdown and write-off date texts counted as valid, empty, NULL or invalid.

    Counted per distinct pair of raw texts first, so each text is classified
    once per pair rather than once per drawdown.
    """
    texts = loans.groupBy("opened_raw", "writeoff_raw").count()
    pairs = texts.groupBy(_date_class("opened_raw").alias("o"), _date_class("writeoff_raw").alias("w")).agg(
        F.sum("count").alias("count")
    )
    both = pairs.select(
        F.explode(
            F.array(
                F.struct(F.lit("opened").alias("field"), F.col("o").alias("class"), F.col("count").alias("n")),
                F.struct(F.lit("writeoff").alias("field"), F.col("w").alias("class"), F.col("count").alias("n")),
            )
        ).alias("x")
    )
    return both.groupBy(F.col("x.field").alias("field"), F.col("x.class").alias("class")).agg(
        F.sum("x.n").cast("long").alias("n_loans")
    )


# --------------------------------------------------------------------------
# Company reports
# --------------------------------------------------------------------------


def _company_keys(companies: DataFrame) -> DataFrame:
    return companies.select(fold("group_code").alias("_g"), *companies.columns).where(F.col("_g").isNotNull())


def monthly_fees_by_company(loans: DataFrame, companies: DataFrame, cutoff: dt.date = FEE_CUTOFF) -> DataFrame:
    """Fees per calendar month and raw company name (NULL for unmatched drawdowns).

    Drawdowns are counted per raw date text and company code first (no
    parsing), each distinct text is parsed once, and fees are summed per month
    and raw code, so the join to the company list sees months x codes rows,
    not one row per drawdown.
    """
    per_text = loans.groupBy("opened_raw", "group_code").agg(F.count(F.lit(1)).alias("n"))
    opened = parse_dmy("opened_raw")
    per_code = per_text.groupBy(F.month(opened).alias("month"), F.col("group_code")).agg(
        F.sum(fee_column(opened, cutoff) * F.col("n")).alias("fee")
    )
    comp = _company_keys(companies).select("_g", "company_name")
    joined = per_code.join(comp, fold(per_code["group_code"]) == comp["_g"], "left")
    return joined.groupBy("month", "company_name").agg(F.sum("fee").cast(SUM_TYPE).alias("total_fee"))


def rank_monthly_fees(fees: DataFrame, n: int = 2) -> DataFrame:
    """Merge namesakes by folded name and keep the ``n`` best per month."""
    totals = sum_by_folded(fees, ["company_name"], {"total_fee": F.sum("total_fee").cast(SUM_TYPE)}, keys=["month"])
    ranked = top_n_per_group(
        totals,
        ["month"],
        [F.col("total_fee").desc(), F.col(folded_key("company_name")).asc_nulls_first()],
        n,
    )
    return ranked.select(
        "month", month_name("month").alias("month_name"), "company_name", "total_fee", "rank"
    )


def top_companies_by_month(
    loans: DataFrame, companies: DataFrame, n: int = 2, cutoff: dt.date = FEE_CUTOFF
) -> DataFrame:
    """The ``n`` companies with the most drawdown fees in each calendar month, years merged.

    Unmatched drawdowns form one NULL company; namesakes under different
    codes merge.
    """
    return rank_monthly_fees(monthly_fees_by_company(loans, companies, cutoff), n)


def top_company_by_loans(loans: DataFrame, companies: DataFrame, k: int = 1) -> DataFrame:
    """The company with the most drawdowns; drawdowns matching no company drop out.

    A repeated company code counts each drawdown once per matching row.
    """
    per_code = loans.groupBy("group_code").agg(F.count(F.lit(1)).alias("n"))
    comp = _company_keys(companies).select(
        "_g", F.col("group_code").alias("company_code"), "company_name"
    )
    joined = per_code.join(comp, fold(per_code["group_code"]) == comp["_g"], "inner")
    grouped = joined.groupBy("_g", fold("company_name").alias("_n")).agg(
        F.min("company_code").alias("group_code"),
        F.min("company_name").alias("company_name"),
        F.sum("n").cast("long").alias("n_loans"),
    )
    return grouped.orderBy(
        F.col("n_loans").desc(), F.col("_g").asc_nulls_first(), F.col("_n").asc_nulls_first()
    ).limit(k).select("group_code", "company_name", "n_loans")


def company_portfolio(loans: DataFrame, companies: DataFrame) -> DataFrame:
    """Per folded company code on the drawdowns: counts, borrowers, amounts and loss percentage.

    Three hash aggregations (raw code and borrower, folded code and borrower,
    folded code); labels come from the distinct raw codes.
    """
    per_pair = loans.groupBy("group_code", "person_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("a"),
        F.sum("writeoff_amount").alias("w"),
    )
    per_person = per_pair.groupBy(fold("group_code").alias(folded_key("group_code")), "person_id").agg(
        F.sum("n").alias("n"), F.sum("a").alias("a"), F.sum("w").alias("w")
    )
    per_code = per_person.groupBy(folded_key("group_code")).agg(
        F.sum("n").cast("long").alias("n_loans"),
        F.count("person_id").alias("n_borrowers"),
        F.sum("a").cast(SUM_TYPE).alias("total_amount"),
        F.coalesce(F.sum("w"), F.lit(0)).cast(SUM_TYPE).alias("total_writeoff"),
    )
    labelled = join_labels(per_code, folded_labels(loans, "group_code"), "group_code")
    known = _company_keys(companies).select(F.col("_g").alias("_kg")).distinct()
    joined = labelled.join(known, labelled[folded_key("group_code")] == known["_kg"], "left")
    return joined.select(
        "group_code",
        F.col("_kg").isNotNull().alias("known"),
        "n_loans",
        "n_borrowers",
        "total_amount",
        "total_writeoff",
        percent(F.col("total_writeoff"), F.col("total_amount")).alias("loss_pct"),
    )


def namesake_companies(companies: DataFrame) -> DataFrame:
    """Company names (folded) shared by two or more distinct folded company codes."""
    named = companies.where(F.col("company_name").isNotNull())
    grouped = named.groupBy(fold("company_name").alias("_n")).agg(
        F.min("company_name").alias("company_name"),
        F.countDistinct(fold("group_code")).alias("n_codes"),
    )
    return grouped.where(F.col("n_codes") >= 2).select("company_name", "n_codes")


# --------------------------------------------------------------------------
# Person and surname reports
# --------------------------------------------------------------------------


def surname_cohort(persons: DataFrame, surname: str = SURNAME) -> DataFrame:
    """Persons rows whose paternal or maternal surname equals ``surname`` (folded)."""
    s = fold_text(surname)
    return persons.where((fold("paternal_surname") == s) | (fold("maternal_surname") == s))


def either_cohort(persons: DataFrame, paternal: str = EITHER_PATERNAL, maternal: str = EITHER_MATERNAL) -> DataFrame:
    """Persons rows with paternal surname ``paternal`` or maternal surname ``maternal`` (folded)."""
    return persons.where(
        (fold("paternal_surname") == fold_text(paternal)) | (fold("maternal_surname") == fold_text(maternal))
    )


def _cohort_ids(cohort: DataFrame) -> DataFrame:
    return cohort.select(F.col("client_id").cast("long").alias("_id")).where(F.col("_id").isNotNull()).distinct()


def distinct_borrowers(cohort: DataFrame, loans: DataFrame) -> DataFrame:
    """One row: distinct non-NULL IDs of ``cohort`` that have at least one drawdown.

    The drawdowns are first cut down to the cohort's, so only those are
    counted, and a borrower's rows are merged map-side.
    """
    return _of_cohort(cohort, loans).agg(F.countDistinct("person_id").alias("n_borrowers"))


def _of_cohort(cohort: DataFrame, loans: DataFrame) -> DataFrame:
    ids = _cohort_ids(cohort)
    return loans.join(ids, loans["person_id"] == ids["_id"], "left_semi")


def surname_client_count(persons: DataFrame, surname: str = SURNAME) -> DataFrame:
    """Persons rows carrying ``surname`` in either position, repeats included."""
    s = fold_text(surname)
    return persons.agg(
        F.count_if((fold("paternal_surname") == s) | (fold("maternal_surname") == s)).alias("n_clients")
    )


def surname_borrower_count(persons: DataFrame, loans: DataFrame, surname: str = SURNAME) -> DataFrame:
    """Distinct people with ``surname`` in either position who have a drawdown."""
    return distinct_borrowers(surname_cohort(persons, surname), loans)


def surname_writeoff_count(
    persons: DataFrame, loans: DataFrame, surname: str = SURNAME, default_date: dt.date = NO_WRITEOFF_DATE
) -> DataFrame:
    """Distinct people with ``surname`` having a drawdown written off by amount or by date.

    Only the cohort's drawdowns are looked at, and their date texts parsed.
    """
    flags = _of_cohort(surname_cohort(persons, surname), loans).groupBy("person_id").agg(
        F.max(written_off_by_amount_or_date(default=default_date)).alias("_wo")
    )
    return flags.agg(F.count_if("_wo").alias("n_written_off"))


def surname_funnel(
    persons: DataFrame, loans: DataFrame, surname: str = SURNAME, default_date: dt.date = NO_WRITEOFF_DATE
) -> DataFrame:
    """Registered rows, distinct borrowers and distinct written-off borrowers of one surname.

    One pass: the drawdowns of cohort IDs are reduced to one flag row per
    borrower, joined to the cohort and counted per ID, then totalled.
    """
    cohort = _person_key(surname_cohort(persons, surname))
    ids = _cohort_ids(cohort)
    flags = (
        loans.join(ids, loans["person_id"] == ids["_id"], "left_semi")
        .groupBy("person_id")
        .agg(F.max(written_off_by_amount_or_date(default=default_date)).alias("_wo"))
    )
    joined = cohort.join(flags, cohort["_pid"] == flags["person_id"], "left")
    per_id = joined.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("person_id").isNotNull()).alias("borrower"),
        F.max(F.coalesce(F.col("_wo"), F.lit(False))).alias("wo"),
    )
    has_id = F.col("_pid").isNotNull()
    return per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_clients"),
        F.count_if(has_id & F.col("borrower")).alias("n_borrowers"),
        F.count_if(has_id & F.col("wo")).alias("n_written_off"),
    )


def surname_either_borrowers(
    persons: DataFrame, loans: DataFrame, paternal: str = EITHER_PATERNAL, maternal: str = EITHER_MATERNAL
) -> DataFrame:
    """Distinct borrowers whose paternal surname is one value or maternal surname another."""
    return distinct_borrowers(either_cohort(persons, paternal, maternal), loans)


def surname_either_detail(
    persons: DataFrame, loans: DataFrame, paternal: str = EITHER_PATERNAL, maternal: str = EITHER_MATERNAL
) -> DataFrame:
    """The persons behind :func:`surname_either_borrowers`, one row per matching drawdown."""
    cohort = _person_key(either_cohort(persons, paternal, maternal))
    joined = cohort.join(loans.select("person_id"), cohort["_pid"] == F.col("person_id"), "inner")
    return joined.select("client_id", "maternal_surname", "paternal_surname")


def surname_pair_uptake(
    persons: DataFrame, loans: DataFrame, paternal: str = PAIR_PATERNAL, maternal: str = PAIR_MATERNAL
) -> DataFrame:
    """For one surname pair: registered rows and rows whose ID borrowed a non-zero total."""
    cohort = _person_key(
        persons.where(
            (fold("paternal_surname") == fold_text(paternal)) & (fold("maternal_surname") == fold_text(maternal))
        )
    )
    ids = _cohort_ids(cohort)
    totals = (
        loans.join(ids, loans["person_id"] == ids["_id"], "left_semi")
        .groupBy("person_id")
        .agg(F.sum("amount").alias("_total"))
    )
    joined = cohort.join(totals, cohort["_pid"] == totals["person_id"], "left")
    return joined.groupBy(fold("paternal_surname"), fold("maternal_surname")).agg(
        F.min("paternal_surname").alias("paternal_surname"),
        F.min("maternal_surname").alias("maternal_surname"),
        F.count(F.lit(1)).alias("n_clients"),
        F.count_if(F.col("_total").isNotNull() & (F.col("_total") != 0)).alias("n_with_loans"),
    ).select("paternal_surname", "maternal_surname", "n_clients", "n_with_loans")


def _carried_totals(persons: DataFrame, loans: DataFrame) -> DataFrame:
    """Persons rows carrying their ID's total drawdown amount (0 when none)."""
    totals = loans.groupBy("person_id").agg(F.sum("amount").alias("_total"))
    p = _person_key(persons)
    joined = p.join(totals, p["_pid"] == totals["person_id"], "left")
    return joined.select(
        "paternal_surname", "maternal_surname", F.coalesce(F.col("_total"), F.lit(0)).cast(SUM_TYPE).alias("carried")
    )


def surname_pair_totals(persons: DataFrame, loans: DataFrame) -> DataFrame:
    """Amount borrowed per folded paternal and maternal surname pair."""
    grouped = sum_by_folded(
        _carried_totals(persons, loans),
        ["paternal_surname", "maternal_surname"],
        {"n_clients": F.count(F.lit(1)), "total_amount": F.sum("carried").cast(SUM_TYPE)},
    )
    return grouped.select("paternal_surname", "maternal_surname", "n_clients", "total_amount")


def top_surname_pair(persons: DataFrame, loans: DataFrame, n: int = 1) -> DataFrame:
    """For each paternal surname, the maternal surname(s) whose holders borrowed most."""
    grouped = sum_by_folded(
        _carried_totals(persons, loans),
        ["paternal_surname", "maternal_surname"],
        {"total_amount": F.sum("carried").cast(SUM_TYPE)},
    )
    ranked = top_n_per_group(
        grouped,
        [folded_key("paternal_surname")],
        [F.col("total_amount").desc(), F.col(folded_key("maternal_surname")).asc_nulls_first()],
        n,
    )
    return ranked.select("paternal_surname", "maternal_surname", "total_amount", "rank")


def _surname_losses(loans: DataFrame, persons: DataFrame) -> DataFrame:
    """Loss percentage of every paternal surname: total written off over total lent.

    Drawdowns are totalled per borrower first; joining those totals to every
    persons row gives the same sums as joining every drawdown.
    """
    totals = borrower_totals(loans)
    p = _person_key(persons)
    joined = p.join(totals, p["_pid"] == totals["person_id"], "inner")
    grouped = sum_by_folded(
        joined,
        ["paternal_surname"],
        {
            "total_amount": F.sum("total_amount").cast(SUM_TYPE),
            "total_writeoff": F.sum("total_writeoff").cast(SUM_TYPE),
        },
    )
    return grouped.select(
        "paternal_surname",
        "total_amount",
        "total_writeoff",
        percent(F.col("total_writeoff"), F.col("total_amount")).alias("loss_pct"),
        folded_key("paternal_surname"),
    )


def surname_loss_table(loans: DataFrame, persons: DataFrame) -> DataFrame:
    """Loss percentage of every paternal surname, the full table behind :func:`highest_loss_surname`."""
    return _surname_losses(loans, persons).select("paternal_surname", "total_amount", "total_writeoff", "loss_pct")


def highest_loss_surname(loans: DataFrame, persons: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` paternal surnames with the largest ratio of written off to lent."""
    table = _surname_losses(loans, persons)
    return table.orderBy(
        F.col("loss_pct").desc_nulls_last(), F.col(folded_key("paternal_surname")).asc_nulls_first()
    ).limit(k).select("paternal_surname", "total_amount", "total_writeoff", "loss_pct")


def highest_loss_loan(loans: DataFrame, persons: DataFrame, k: int = 1) -> DataFrame:
    """The written-off drawdown of a registered person with the largest loss percentage."""
    written_off = loans.where(F.col("writeoff_amount") > 0).select("person_id", "writeoff_amount", "amount")
    p = _person_key(persons).select("_pid", "paternal_surname")
    joined = written_off.join(p, written_off["person_id"] == p["_pid"], "inner")
    scored = joined.select(
        "paternal_surname", "writeoff_amount", "amount",
        percent(F.col("writeoff_amount"), F.col("amount")).alias("loss_pct"),
    )
    return scored.orderBy(
        F.col("loss_pct").desc_nulls_last(),
        F.col("paternal_surname").asc_nulls_first(),
        F.col("writeoff_amount").asc_nulls_first(),
        F.col("amount").asc_nulls_first(),
    ).limit(k)


def city_portfolio(persons: DataFrame, loans: DataFrame) -> DataFrame:
    """Per folded city: registered rows, distinct borrowers, amount lent and written off."""
    totals = borrower_totals(loans)
    p = _person_key(persons)
    joined = p.join(totals, p["_pid"] == totals["person_id"], "left")
    per_id = joined.groupBy(fold("city").alias(folded_key("city")), "_pid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("person_id").isNotNull()).alias("borrower"),
        F.sum(F.coalesce("total_amount", _zero_sum())).alias("a"),
        F.sum(F.coalesce("total_writeoff", _zero_sum())).alias("w"),
    )
    per_city = per_id.groupBy(folded_key("city")).agg(
        F.sum("rows").cast("long").alias("n_clients"),
        F.count_if(F.col("_pid").isNotNull() & F.col("borrower")).alias("n_borrowers"),
        F.sum("a").cast(SUM_TYPE).alias("total_amount"),
        F.sum("w").cast(SUM_TYPE).alias("total_writeoff"),
    )
    labelled = join_labels(per_city, folded_labels(persons, "city"), "city")
    return labelled.select("city", "n_clients", "n_borrowers", "total_amount", "total_writeoff")


# --------------------------------------------------------------------------
# Status reports
# --------------------------------------------------------------------------


def portfolio_by_status(persons: DataFrame, loans: DataFrame) -> DataFrame:
    """Per client status: distinct clients, drawdowns and amounts lent, write-offs and losses.

    Drawdowns are summarised per borrower once; the summary carries both the
    status flag and the measures, and each persons row repeats its ID's
    measures, as joining every drawdown would.
    """
    per_borrower = loans.groupBy("person_id").agg(
        F.max(written_off_by_amount().cast("int")).alias("_wo"),
        F.count_if(F.col("amount") > 0).alias("n_pos"),
        F.sum("amount").alias("amt"),
        F.count_if(written_off_by_amount()).alias("n_wo"),
        F.sum("writeoff_amount").alias("wo_amt"),
    )
    p = _person_key(persons)
    joined = p.join(per_borrower, p["_pid"] == per_borrower["person_id"], "left")
    status = F.when(F.col("_wo") == 1, "BLOQUEADO").when(F.col("person_id").isNotNull(), "ACTIVO").otherwise(
        "INACTIVO"
    )
    per_id = joined.groupBy(status.alias("status"), "_pid").agg(
        F.sum("n_pos").alias("n_pos"), F.sum("amt").alias("amt"), F.sum("n_wo").alias("n_wo"),
        F.sum("wo_amt").alias("wo_amt"),
    )
    return per_id.groupBy("status").agg(
        F.count("_pid").alias("n_clients"),
        F.coalesce(F.sum("n_pos"), F.lit(0)).cast("long").alias("n_loans"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast(SUM_TYPE).alias("total_amount"),
        F.coalesce(F.sum("n_wo"), F.lit(0)).cast("long").alias("n_writeoffs"),
        F.coalesce(F.sum("wo_amt"), F.lit(0)).cast(SUM_TYPE).alias("total_writeoff"),
    )


def _numbered_statuses(companies: DataFrame) -> DataFrame:
    """Company status spellings, numbered in folded order; ``_status`` is the same for equal folded ones."""
    spellings = companies.select("company_status").distinct().withColumn("_folded", fold("company_status"))
    folded = F.col("_folded").asc_nulls_first()
    return spellings.select(
        F.col("company_status").alias("_spelling"),
        F.dense_rank().over(Window.orderBy(folded)).alias("_status"),
        F.row_number().over(Window.orderBy(folded, F.col("company_status").asc_nulls_first())).alias("_no"),
    )


def status_matrix(persons: DataFrame, loans: DataFrame, companies: DataFrame) -> DataFrame:
    """Portfolio by company status and client status, numbered within client status.

    Only registered borrowers count, so INACTIVO clients never appear.  Drawdowns are
    reduced to one row per borrower and raw company code before any join.  One
    pass over each borrower's rows, sorted by company status, finds the write-off
    flag that they share and the first row of each company status, which counts
    the client; so no task keeps a table of clients, and all that follows are sums
    by company.  Status texts are few; they are numbered on the company list, and
    rows carry numbers until the end.
    """
    per_pair = loans.groupBy("person_id", "group_code").agg(
        F.count("amount").alias("n"),
        F.sum("amount").alias("amt"),
        F.max(written_off_by_amount().cast("int")).alias("_wo"),
    )
    statuses = _numbered_statuses(companies)
    keys = _company_keys(companies).select("_g", "company_status")
    comp = keys.join(statuses, keys["company_status"].eqNullSafe(statuses["_spelling"])).select("_g", "_status", "_no")
    # Drawdowns of unknown companies may block a borrower, so they stay until the flag is known.
    coded = per_pair.join(F.broadcast(comp), fold("group_code") == comp["_g"], "left").drop("group_code")
    by_status = Window.partitionBy("person_id").orderBy("_status")
    whole = by_status.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    flagged = coded.select(
        "*",
        status_from_flags(F.max("_wo").over(whole), F.lit(True)).alias("status"),
        (~F.lag("_status").over(by_status).eqNullSafe(F.col("_status"))).alias("_first"),
    ).where(F.col("_g").isNotNull())
    # An ID on several register rows counts its drawdowns as often.  The register grows with the business: never broadcast it.
    people = _person_key(persons.select("client_id")).groupBy("_pid").agg(F.count("*").alias("_rows"))
    joined = flagged.join(people.hint("merge"), flagged["person_id"] == people["_pid"])
    per_company = joined.groupBy("_status", "status", "_g").agg(
        F.count_if("_first").alias("n_clients"),
        F.sum(F.col("n") * F.col("_rows")).alias("n"),
        F.sum(F.col("amt") * F.col("_rows").cast("decimal(10,0)")).alias("amt"),
        F.min("_no").alias("_no"),
    )
    measures = per_company.groupBy("_status", "status").agg(
        F.count("*").alias("n_companies"),
        F.sum("n_clients").alias("n_clients"),
        F.sum("n").cast("long").alias("n_loans"),
        F.sum("amt").cast(SUM_TYPE).alias("total_amount"),
        F.min("_no").alias("_label"),
    )
    ranked = number_in_partition(measures, ["status"], [F.col("_status")])
    labels = statuses.select(F.col("_no").alias("_label"), F.col("_spelling").alias("company_status"))
    return ranked.join(labels, "_label").select(
        "company_status", "rank", "status", "n_companies", "n_clients", "n_loans", "total_amount"
    )


def approx_clients_by_status(persons: DataFrame, loans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct clients per status (HyperLogLog++, relative error ``rsd``)."""
    people = with_status(persons.select("client_id"), borrower_flags(loans))
    return people.groupBy("status").agg(
        F.approx_count_distinct("client_id", rsd).cast("double").alias("n_clients")
    )


LOSS_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_loss_quantiles(loans: DataFrame, quantiles=LOSS_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the loss percentage of written-off drawdowns.

    ``percentile_approx`` merges per-partition sketches; its rank error is at
    most ``1 / accuracy`` of the population.
    """
    population = loans.where((F.col("writeoff_amount") > 0) & (F.col("amount") > 0))
    loss = (F.col("writeoff_amount").cast("double") * 100.0 / F.col("amount").cast("double"))
    sketch = population.agg(F.percentile_approx(loss, list(quantiles), accuracy).alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return sketch.select(F.posexplode("v").alias("i", "loss_pct")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("loss_pct").cast("double")
    )


# --------------------------------------------------------------------------
# DuckDB reference queries
# --------------------------------------------------------------------------

_F = duck.fold

LOWEST_LOSS_LOAN_SQL = f"""
SELECT group_code, person_id, opened_raw, amount, writeoff_raw, writeoff_amount,
       {duck.pct('writeoff_amount', 'amount')} AS loss_pct
FROM loans WHERE writeoff_amount > 0
ORDER BY loss_pct ASC NULLS FIRST, group_code ASC NULLS FIRST, person_id ASC NULLS FIRST,
         opened_raw ASC NULLS FIRST, amount ASC NULLS FIRST, writeoff_raw ASC NULLS FIRST,
         writeoff_amount ASC NULLS FIRST
LIMIT 1
"""

LOAN_GROUP_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_loans, CAST(count(DISTINCT {_F('group_code')}) AS BIGINT) AS n_groups
FROM loans WHERE group_code IS NOT NULL
"""

MONTHLY_DRAWDOWNS_SQL = f"""
WITH c AS (SELECT *, {duck.dmy('opened_raw')} AS d FROM loans)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS n_loans,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
       CAST(sum({duck.fee('d')}) AS DECIMAL(25,2)) AS total_fee,
       CAST(count(*) FILTER (WHERE writeoff_amount > 0) AS BIGINT) AS n_writeoffs
FROM c GROUP BY 1, 2
"""

WRITEOFF_CONSISTENCY_SQL = f"""
SELECT coalesce(writeoff_amount > 0, false) AS has_amount,
       coalesce({duck.dmy('writeoff_raw')} <> DATE '2000-01-01', false) AS has_date,
       CAST(count(*) AS BIGINT) AS n_loans,
       CAST(coalesce(sum(writeoff_amount), 0) AS DECIMAL(25,2)) AS total_writeoff
FROM loans GROUP BY 1, 2
"""


def _duck_class(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN 'null' WHEN {x} = '' THEN 'empty' "
        f"WHEN {duck.dmy(x)} IS NOT NULL THEN 'valid' ELSE 'invalid' END"
    )


DATE_QUALITY_SQL = f"""
SELECT field, class, CAST(count(*) AS BIGINT) AS n_loans FROM (
  SELECT 'opened' AS field, {_duck_class('opened_raw')} AS class FROM loans
  UNION ALL
  SELECT 'writeoff' AS field, {_duck_class('writeoff_raw')} AS class FROM loans
) GROUP BY 1, 2
"""

TOP_COMPANIES_BY_MONTH_SQL = f"""
WITH l AS (
  SELECT month({duck.dmy('opened_raw')}) AS m, {duck.fee(duck.dmy('opened_raw'))} AS fee, {_F('group_code')} AS g
  FROM loans
), j AS (
  SELECT l.m, l.fee, c.company_name FROM l LEFT JOIN companies c ON l.g = {_F('c.group_code')}
), t AS (
  SELECT m, {_F('company_name')} AS k, min(company_name) AS company_name, sum(fee) AS total_fee
  FROM j GROUP BY m, k
), r AS (
  SELECT *, row_number() OVER (PARTITION BY m ORDER BY total_fee DESC, k ASC NULLS FIRST) AS rank FROM t
)
SELECT CAST(m AS INTEGER) AS month, monthname(make_date(2000, CAST(m AS INTEGER), 1)) AS month_name,
       company_name, CAST(total_fee AS DECIMAL(25,2)) AS total_fee, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 2
"""

TOP_COMPANY_BY_LOANS_SQL = f"""
SELECT min(c.group_code) AS group_code, min(c.company_name) AS company_name, CAST(count(*) AS BIGINT) AS n_loans
FROM loans l JOIN companies c ON {_F('l.group_code')} = {_F('c.group_code')}
GROUP BY {_F('c.group_code')}, {_F('c.company_name')}
ORDER BY n_loans DESC, {_F('c.group_code')} ASC NULLS FIRST, {_F('c.company_name')} ASC NULLS FIRST
LIMIT 1
"""

COMPANY_PORTFOLIO_SQL = f"""
WITH g AS (
  SELECT {_F('group_code')} AS k, min(group_code) AS group_code, CAST(count(*) AS BIGINT) AS n_loans,
         CAST(count(DISTINCT person_id) AS BIGINT) AS n_borrowers,
         CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
         CAST(coalesce(sum(writeoff_amount), 0) AS DECIMAL(25,2)) AS total_writeoff
  FROM loans GROUP BY k
)
SELECT group_code,
       EXISTS (SELECT 1 FROM companies c WHERE {_F('c.group_code')} = g.k) AS known,
       n_loans, n_borrowers, total_amount, total_writeoff,
       {duck.pct('total_writeoff', 'total_amount')} AS loss_pct
FROM g
"""

NAMESAKE_COMPANIES_SQL = f"""
SELECT min(company_name) AS company_name, CAST(count(DISTINCT {_F('group_code')}) AS BIGINT) AS n_codes
FROM companies WHERE company_name IS NOT NULL
GROUP BY {_F('company_name')} HAVING count(DISTINCT {_F('group_code')}) >= 2
"""


def _duck_cohort(surname: str = "martinez") -> str:
    return f"({_F('paternal_surname')} = '{surname}' OR {_F('maternal_surname')} = '{surname}')"


SURNAME_CLIENT_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_clients FROM persons WHERE {_duck_cohort()}
"""

SURNAME_BORROWER_COUNT_SQL = f"""
SELECT CAST(count(DISTINCT client_id) AS BIGINT) AS n_borrowers
FROM persons WHERE {_duck_cohort()} AND client_id IN (SELECT person_id FROM loans)
"""

_DUCK_WRITTEN_OFF = (
    f"(writeoff_amount > 0 OR coalesce({duck.dmy('writeoff_raw')}, DATE '2000-01-01') <> DATE '2000-01-01')"
)

SURNAME_WRITEOFF_COUNT_SQL = f"""
SELECT CAST(count(DISTINCT client_id) AS BIGINT) AS n_written_off
FROM persons WHERE {_duck_cohort()}
  AND client_id IN (SELECT person_id FROM loans WHERE {_DUCK_WRITTEN_OFF})
"""

SURNAME_FUNNEL_SQL = f"""
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM persons WHERE {_duck_cohort()}) AS n_clients,
  (SELECT CAST(count(DISTINCT client_id) AS BIGINT) FROM persons
     WHERE {_duck_cohort()} AND client_id IN (SELECT person_id FROM loans)) AS n_borrowers,
  (SELECT CAST(count(DISTINCT client_id) AS BIGINT) FROM persons
     WHERE {_duck_cohort()} AND client_id IN (SELECT person_id FROM loans WHERE {_DUCK_WRITTEN_OFF})) AS n_written_off
"""

_DUCK_EITHER = f"({_F('paternal_surname')} = 'duran' OR {_F('maternal_surname')} = 'alberto')"

SURNAME_EITHER_BORROWERS_SQL = f"""
SELECT CAST(count(DISTINCT client_id) AS BIGINT) AS n_borrowers
FROM persons WHERE {_DUCK_EITHER} AND client_id IN (SELECT person_id FROM loans)
"""

SURNAME_EITHER_DETAIL_SQL = f"""
SELECT p.client_id, p.maternal_surname, p.paternal_surname
FROM persons p JOIN loans l ON l.person_id = p.client_id
WHERE {_DUCK_EITHER.replace('paternal_surname', 'p.paternal_surname').replace('maternal_surname', 'p.maternal_surname')}
"""

SURNAME_PAIR_UPTAKE_SQL = f"""
WITH t AS (SELECT person_id, sum(amount) AS total FROM loans GROUP BY person_id)
SELECT min(p.paternal_surname) AS paternal_surname, min(p.maternal_surname) AS maternal_surname,
       CAST(count(*) AS BIGINT) AS n_clients,
       CAST(count(*) FILTER (WHERE t.total IS NOT NULL AND t.total <> 0) AS BIGINT) AS n_with_loans
FROM persons p LEFT JOIN t ON t.person_id = p.client_id
WHERE {_F('p.paternal_surname')} = 'ruiz' AND {_F('p.maternal_surname')} = 'gonzalez'
GROUP BY {_F('p.paternal_surname')}, {_F('p.maternal_surname')}
"""

_DUCK_CARRIED = """
t AS (SELECT person_id, sum(amount) AS total FROM loans GROUP BY person_id),
c AS (SELECT p.paternal_surname, p.maternal_surname, coalesce(t.total, 0) AS carried
      FROM persons p LEFT JOIN t ON t.person_id = p.client_id)
"""

SURNAME_PAIR_TOTALS_SQL = f"""
WITH {_DUCK_CARRIED}
SELECT min(paternal_surname) AS paternal_surname, min(maternal_surname) AS maternal_surname,
       CAST(count(*) AS BIGINT) AS n_clients, CAST(sum(carried) AS DECIMAL(25,2)) AS total_amount
FROM c GROUP BY {_F('paternal_surname')}, {_F('maternal_surname')}
"""

TOP_SURNAME_PAIR_SQL = f"""
WITH {_DUCK_CARRIED},
g AS (
  SELECT {_F('paternal_surname')} AS kp, {_F('maternal_surname')} AS km,
         min(paternal_surname) AS paternal_surname, min(maternal_surname) AS maternal_surname,
         CAST(sum(carried) AS DECIMAL(25,2)) AS total_amount
  FROM c GROUP BY kp, km
), r AS (
  SELECT *, row_number() OVER (PARTITION BY kp ORDER BY total_amount DESC, km ASC NULLS FIRST) AS rank FROM g
)
SELECT paternal_surname, maternal_surname, total_amount, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 1
"""

SURNAME_LOSS_TABLE_SQL = f"""
WITH g AS (
  SELECT min(p.paternal_surname) AS paternal_surname,
         CAST(sum(l.amount) AS DECIMAL(25,2)) AS total_amount,
         CAST(coalesce(sum(l.writeoff_amount), 0) AS DECIMAL(25,2)) AS total_writeoff
  FROM loans l JOIN persons p ON p.client_id = l.person_id
  GROUP BY {_F('p.paternal_surname')}
)
SELECT paternal_surname, total_amount, total_writeoff, {duck.pct('total_writeoff', 'total_amount')} AS loss_pct FROM g
"""

HIGHEST_LOSS_SURNAME_SQL = f"""
WITH g AS (
  SELECT {_F('p.paternal_surname')} AS k, min(p.paternal_surname) AS paternal_surname,
         CAST(sum(l.amount) AS DECIMAL(25,2)) AS total_amount,
         CAST(coalesce(sum(l.writeoff_amount), 0) AS DECIMAL(25,2)) AS total_writeoff
  FROM loans l JOIN persons p ON p.client_id = l.person_id
  GROUP BY k
)
SELECT paternal_surname, total_amount, total_writeoff, {duck.pct('total_writeoff', 'total_amount')} AS loss_pct
FROM g ORDER BY loss_pct DESC NULLS LAST, k ASC NULLS FIRST LIMIT 1
"""

HIGHEST_LOSS_LOAN_SQL = f"""
SELECT p.paternal_surname, l.writeoff_amount, l.amount, {duck.pct('l.writeoff_amount', 'l.amount')} AS loss_pct
FROM loans l JOIN persons p ON p.client_id = l.person_id
WHERE l.writeoff_amount > 0
ORDER BY loss_pct DESC NULLS LAST, p.paternal_surname ASC NULLS FIRST, l.writeoff_amount ASC NULLS FIRST,
         l.amount ASC NULLS FIRST
LIMIT 1
"""

CITY_PORTFOLIO_SQL = f"""
WITH t AS (
  SELECT person_id, sum(amount) AS a, coalesce(sum(writeoff_amount), 0) AS w FROM loans GROUP BY person_id
)
SELECT min(p.city) AS city, CAST(count(*) AS BIGINT) AS n_clients,
       CAST(count(DISTINCT CASE WHEN t.person_id IS NOT NULL THEN p.client_id END) AS BIGINT) AS n_borrowers,
       CAST(coalesce(sum(t.a), 0) AS DECIMAL(25,2)) AS total_amount,
       CAST(coalesce(sum(t.w), 0) AS DECIMAL(25,2)) AS total_writeoff
FROM persons p LEFT JOIN t ON t.person_id = p.client_id
GROUP BY {_F('p.city')}
"""

PORTFOLIO_BY_STATUS_SQL = """
WITH f AS (
  SELECT person_id, max(CASE WHEN writeoff_amount > 0 THEN 1 ELSE 0 END) AS wo FROM loans GROUP BY person_id
), s AS (
  SELECT p.client_id,
         CASE WHEN f.wo = 1 THEN 'BLOQUEADO' WHEN f.person_id IS NOT NULL THEN 'ACTIVO' ELSE 'INACTIVO' END AS status
  FROM persons p LEFT JOIN f ON f.person_id = p.client_id
)
SELECT s.status, CAST(count(DISTINCT s.client_id) AS BIGINT) AS n_clients,
       CAST(count(*) FILTER (WHERE l.amount > 0) AS BIGINT) AS n_loans,
       CAST(coalesce(sum(l.amount), 0) AS DECIMAL(25,2)) AS total_amount,
       CAST(count(*) FILTER (WHERE l.writeoff_amount > 0) AS BIGINT) AS n_writeoffs,
       CAST(coalesce(sum(l.writeoff_amount), 0) AS DECIMAL(25,2)) AS total_writeoff
FROM s LEFT JOIN loans l ON l.person_id = s.client_id
GROUP BY s.status
"""

STATUS_MATRIX_SQL = f"""
WITH f AS (
  SELECT person_id, max(CASE WHEN writeoff_amount > 0 THEN 1 ELSE 0 END) AS wo FROM loans GROUP BY person_id
), s AS (
  SELECT p.client_id,
         CASE WHEN f.wo = 1 THEN 'BLOQUEADO' WHEN f.person_id IS NOT NULL THEN 'ACTIVO' ELSE 'INACTIVO' END AS status
  FROM persons p LEFT JOIN f ON f.person_id = p.client_id
), g AS (
  SELECT {_F('c.company_status')} AS ks, s.status, min(c.company_status) AS company_status,
         CAST(count(DISTINCT {_F('c.group_code')}) AS BIGINT) AS n_companies,
         CAST(count(DISTINCT s.client_id) AS BIGINT) AS n_clients,
         CAST(count(l.amount) AS BIGINT) AS n_loans,
         CAST(sum(l.amount) AS DECIMAL(25,2)) AS total_amount
  FROM s JOIN loans l ON l.person_id = s.client_id
         JOIN companies c ON {_F('c.group_code')} = {_F('l.group_code')}
  GROUP BY ks, s.status
)
SELECT company_status, CAST(row_number() OVER (PARTITION BY status ORDER BY ks ASC NULLS FIRST) AS INTEGER) AS rank,
       status, n_companies, n_clients, n_loans, total_amount
FROM g
"""
