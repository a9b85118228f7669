"""Runnable jobs: each takes a Spark session and a data directory.

A data directory holds one Parquet dataset per table (``loans.parquet``,
``persons.parquet``, ``companies.parquet``, ``issuers.parquet``,
``landing_lines.parquet``).  Every job reads the whole tables it needs, runs
one plan from :mod:`cartera.plans` and returns the result DataFrame without
collecting it.  Jobs that publish or stream write under the session's shared
checkpoint folder (``spark.checkpoint.dir``), in a fresh folder per run.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.operators import relational
from cartera.plans import (
    build, cities, cleaning, clusters, export, layouts, lookup, mart, pseudonyms, quality, ratings, refresh, reports, risk, screening,
    vintages,
)
from cartera.sources import landing
from cartera.sources.sinks import publish_table
from cartera.sources.tables import landing_glob, read_table, table_glob
from cartera.streaming import ingest, state
from cartera.sources.workspace import run_dir


def _t(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, name, spread=spread)


def _parsed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table whose rows the job parses as text: spread small scans over all cores."""
    return read_table(spark, data_dir, name, spread=True)


def _published(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = f"{run_dir(spark, purpose)}/table"
    publish_table(df, path)
    return spark.read.parquet(path)


# Cleaning and enrichment -----------------------------------------------------


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned drawdowns (dates and fee), published as a full rebuild."""
    return _published(spark, cleaning.clean_loans(_parsed(spark, data_dir, "loans")), "clean_loans")


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with a cleaned tax ID, published as a full rebuild."""
    return _published(spark, cleaning.clean_companies(_t(spark, data_dir, "companies")), "clean_companies")


def prepare_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issuers with the default entity type, published as a full rebuild."""
    return _published(spark, cleaning.prepare_issuers(_t(spark, data_dir, "issuers")), "prepare_issuers")


def client_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with their status, published as a full rebuild."""
    persons, loans = _t(spark, data_dir, "persons"), _t(spark, data_dir, "loans")
    return _published(spark, cleaning.client_status(persons, loans), "client_status")


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person ID, the status and the days it became ACTIVO and BLOQUEADO."""
    return cleaning.status_history(_t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))


def borrower_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.borrower_flags(_t(spark, data_dir, "loans"))


def borrower_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.borrower_totals(_t(spark, data_dir, "loans"))


# Reports ---------------------------------------------------------------------


def top_companies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_companies_by_month(_t(spark, data_dir, "loans"), _t(spark, data_dir, "companies"))


def top_company_by_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_company_by_loans(_t(spark, data_dir, "loans"), _t(spark, data_dir, "companies"))


def company_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.company_portfolio(_t(spark, data_dir, "loans"), _t(spark, data_dir, "companies"))


def namesake_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.namesake_companies(_t(spark, data_dir, "companies"))


def lowest_loss_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lowest_loss_loan(_t(spark, data_dir, "loans"))


def loan_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loan_group_counts(_t(spark, data_dir, "loans"))


def monthly_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_drawdowns(_t(spark, data_dir, "loans"))


def writeoff_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.writeoff_consistency(_t(spark, data_dir, "loans"))


def date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.date_quality(_t(spark, data_dir, "loans"))


def surname_client_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.surname_client_count(_t(spark, data_dir, "persons"))


def surname_borrower_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.surname_borrower_count(_t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))


def surname_writeoff_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.surname_writeoff_count(_t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))


def surname_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.surname_funnel(_t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))


def surname_either_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.surname_either_borrowers(_t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))


def surname_either_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.surname_either_detail(_t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))


def surname_pair_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.surname_pair_uptake(_t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))


def surname_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.surname_pair_totals(_t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))


def top_surname_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_surname_pair(_t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))


def surname_loss_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.surname_loss_table(_t(spark, data_dir, "loans"), _t(spark, data_dir, "persons"))


def highest_loss_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.highest_loss_surname(_t(spark, data_dir, "loans"), _t(spark, data_dir, "persons"))


def highest_loss_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.highest_loss_loan(_t(spark, data_dir, "loans"), _t(spark, data_dir, "persons"))


def city_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_portfolio(_t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))


def standard_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person register with one standard name per city."""
    return cities.standard_cities(_t(spark, data_dir, "persons"))


def standard_city_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report by city over standard names, so that no city is split by its spellings."""
    persons = standard_cities(spark, data_dir)
    return reports.city_portfolio(persons.withColumn("city", F.col("standard_city")), _t(spark, data_dir, "loans"))


def portfolio_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.portfolio_by_status(_t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))


def status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_matrix(
        _t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"), _t(spark, data_dir, "companies")
    )


def approx_clients_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_clients_by_status(_t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_loss_quantiles(_t(spark, data_dir, "loans"))


# Vintages, ratings and flat tables --------------------------------------------------


def vintage_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.vintage_loss_curve(_t(spark, data_dir, "loans"))


def borrower_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.borrower_retention(_parsed(spark, data_dir, "loans"))


def loss_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = vintages.FORECAST_AS_OF) -> DataFrame:
    return vintages.loss_forecast(_t(spark, data_dir, "loans"), as_of)


def status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.status_by_month(_t(spark, data_dir, "persons"), _parsed(spark, data_dir, "loans"))


def issuer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.issuer_ratings(_t(spark, data_dir, "issuers"))


def rated_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.rated_employers(_t(spark, data_dir, "companies"), _t(spark, data_dir, "issuers"), _t(spark, data_dir, "loans"))


def drawdown_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat dashboard table, published as a full rebuild."""
    tables = _parsed(spark, data_dir, "loans"), _t(spark, data_dir, "persons"), _t(spark, data_dir, "companies")
    return _published(spark, mart.drawdown_mart(*tables), "drawdown_mart")


def pseudonymized_portfolio(spark: SparkSession, data_dir: str, secret: str | None = None, target: str | None = None) -> DataFrame:
    """Publish ``drawdowns`` and ``clients`` under pseudonyms in the new folder ``target``; returns the drawdowns.

    Name the ``secret`` of an earlier run to give people the same keys again.  Without one a random secret
    is used and forgotten, so that nobody can ever link the keys to people.
    """
    secret = secret or secrets.token_hex(32)
    base = (target or run_dir(spark, "pseudonymized_portfolio")).rstrip("/")
    loans, persons = _parsed(spark, data_dir, "loans"), _t(spark, data_dir, "persons")
    publish_table(pseudonyms.pseudonymized_drawdowns(loans, secret), f"{base}/drawdowns")
    publish_table(pseudonyms.pseudonymized_clients(persons, loans, secret), f"{base}/clients")
    return spark.read.parquet(f"{base}/drawdowns")


# Lookups ---------------------------------------------------------------------


def client_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.client_lookup(_parsed(spark, data_dir, "persons"))


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.distinct_cities(_t(spark, data_dir, "persons"))


def client_lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register stored with folded keys, clustered for lookups; returns the stored copy."""
    path = f"{run_dir(spark, 'client_lookup_layout')}/table"
    lookup.store_lookup_layout(_t(spark, data_dir, "persons"), path)
    return spark.read.parquet(path)


# Quality checks ----------------------------------------------------------------


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["loans", "persons", "companies", "issuers"]
    return quality.schema_violations({n: _t(spark, data_dir, n) for n in names})


def table_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_key_counts(
        _t(spark, data_dir, "loans"), _t(spark, data_dir, "persons"), _t(spark, data_dir, "companies")
    )


def orphan_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_loans(
        _t(spark, data_dir, "loans"), _t(spark, data_dir, "persons"), _t(spark, data_dir, "companies")
    )


def duplicate_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_client_ids(_t(spark, data_dir, "persons"))


def drawdowns_after_writeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.drawdowns_after_writeoff(_parsed(spark, data_dir, "loans"))


def client_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered clients who may be blocked borrowers under another ID."""
    clients = landing.load_client_file(_parsed(spark, data_dir, "landing_lines"))
    return screening.client_screening(clients, _t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))


# Loading delivered files -----------------------------------------------------------


def load_loan_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawdown rows loaded from the delivered files, published."""
    return _published(spark, landing.load_loan_file(_parsed(spark, data_dir, "landing_lines")), "load_loan_file")


def load_client_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows loaded from the delivered files, published."""
    return _published(spark, landing.load_client_file(_parsed(spark, data_dir, "landing_lines")), "load_client_file")


def load_company_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows loaded from the delivered file, published."""
    return _published(spark, landing.load_company_file(_parsed(spark, data_dir, "landing_lines")), "load_company_file")


def load_issuer_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issuer rows loaded from the delivered files, published."""
    return _published(spark, landing.load_issuer_file(_parsed(spark, data_dir, "landing_lines")), "load_issuer_file")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.load_audit(_parsed(spark, data_dir, "landing_lines"))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered loan file, the drawdown lines dated a week or more before its business day."""
    return landing.late_deliveries(_parsed(spark, data_dir, "landing_lines"))


# Streams -----------------------------------------------------------------------------


# A stream keeps its table and its progress in ``folder``.  Name the same shared folder again to go
# on where the last run stopped; without one, a run starts afresh.


def _stream_dirs(spark: SparkSession, purpose: str, folder: str | None) -> tuple[str, str]:
    base = folder.rstrip("/") if folder else run_dir(spark, purpose)
    return f"{base}/table", f"{base}/_checkpoint"


def loan_file_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest every delivered drawdown file as a stream and return the appended table."""
    table, checkpoint = _stream_dirs(spark, "loan_file_stream", folder)
    return ingest.ingest_available(spark, landing_glob(data_dir), "loans", table, checkpoint)


def client_file_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest every delivered person-register file as a stream and return the appended table."""
    table, checkpoint = _stream_dirs(spark, "client_file_stream", folder)
    return ingest.ingest_available(spark, landing_glob(data_dir), "clients", table, checkpoint)


def borrower_flags_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-borrower flags maintained over the drawdown stream; returns the current flags."""
    table, checkpoint = _stream_dirs(spark, "borrower_flags_stream", folder)
    loans = state.loans_stream(spark, table_glob(data_dir, "loans"))
    state.start_borrower_flags(loans, table, checkpoint).awaitTermination()
    return state.current_borrower_flags(spark, table)


def client_status_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Client statuses published with every batch of the drawdown stream; returns the current ones."""
    table, checkpoint = _stream_dirs(spark, "client_status_stream", folder)
    loans = state.loans_stream(spark, table_glob(data_dir, "loans"))
    state.start_client_status(loans, _t(spark, data_dir, "persons"), table, checkpoint).awaitTermination()
    return state.current_client_status(spark, table)


def top_companies_by_month_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The monthly top-two fee ranking maintained over the drawdown stream."""
    table, checkpoint = _stream_dirs(spark, "top_companies_by_month_stream", folder)
    loans = state.loans_stream(spark, table_glob(data_dir, "loans"))
    state.start_monthly_fees(loans, _t(spark, data_dir, "companies"), table, checkpoint).awaitTermination()
    return state.current_top_companies_by_month(spark, table)


# Export, layouts, build and clusters -----------------------------------------------------


def surname_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-surname summary; also writes the quoted CSV export to a fresh folder."""
    summary = export.surname_summary(_t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))
    base = run_dir(spark, "surname_export")
    publish_table(summary, f"{base}/summary")
    stored = spark.read.parquet(f"{base}/summary")
    export.export_surname_summary(stored, f"{base}/export")
    return stored


def loan_person_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drawdowns stored bucketed by borrower; returns the stored table."""
    base = run_dir(spark, "loan_person_layout")
    name = "loans_by_person_" + base.rsplit("-", 1)[-1]
    return layouts.store_loans_by_person(_t(spark, data_dir, "loans"), name, f"{base}/table")


def portfolio_build(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load, clean, enrich and publish the four portfolio tables from the delivered files.

    :func:`cartera.plans.build.built_table` reads them from ``target`` (default: a fresh folder).
    """
    lines = _parsed(spark, data_dir, "landing_lines")
    return build.build_portfolio(lines, target or run_dir(spark, "portfolio_build"))


def portfolio_refresh(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Load the delivered files that ``target`` does not have yet; returns the current clients with their statuses.

    :func:`cartera.plans.refresh.refreshed_table` reads the other tables from ``target``.
    """
    refresh.refresh_portfolio(_parsed(spark, data_dir, "landing_lines"), target)
    return refresh.refreshed_table(spark, target, "clients")


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.person_clusters(_t(spark, data_dir, "persons"))


def writeoff_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write-off risk of the latest drawdowns, learned from the earlier ones."""
    return risk.writeoff_risk_score(_parsed(spark, data_dir, "loans"))


# Single operators over whole tables --------------------------------------------------


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drawdown row and column, as stored."""
    return _t(spark, data_dir, "loans")


def add_null_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drawdowns with their three derived columns declared and still NULL."""
    loans = _t(spark, data_dir, "loans")
    loans = relational.add_null_column(loans, "opened_date", "date")
    loans = relational.add_null_column(loans, "writeoff_date", "date")
    return relational.add_null_column(loans, "fee", "decimal(15,2)")


def union_all_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surname export rows as text, under their literal header row."""
    summary = export.surname_summary(_t(spark, data_dir, "persons"), _t(spark, data_dir, "loans"))
    rows = summary.select("paternal_surname", "n_clients", "has_loans")
    return relational.union_all_header(export.EXPORT_HEADER, rows)


def scalar_subqueries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surname funnel written as three uncorrelated one-value queries side by side."""
    persons, loans = _t(spark, data_dir, "persons"), _t(spark, data_dir, "loans")
    return relational.side_by_side(
        spark,
        {
            "n_clients": reports.surname_client_count(persons),
            "n_borrowers": reports.surname_borrower_count(persons, loans),
            "n_written_off": reports.surname_writeoff_count(persons, loans),
        },
    )
