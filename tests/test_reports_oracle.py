"""Every report equals its DuckDB reference query, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from cartera import jobs
from cartera.plans import build, cleaning, export, lookup, quality, ratings, reports, vintages
from tests.oracle import assert_same

CASES = [
    ("borrower_flags", jobs.borrower_flags, cleaning.BORROWER_FLAGS_SQL, False),
    ("borrower_totals", jobs.borrower_totals, cleaning.BORROWER_TOTALS_SQL, False),
    ("clean_loans", jobs.clean_loans, cleaning.CLEAN_LOANS_SQL, False),
    ("clean_companies", jobs.clean_companies, cleaning.CLEAN_COMPANIES_SQL, False),
    ("prepare_issuers", jobs.prepare_issuers, cleaning.PREPARE_ISSUERS_SQL, False),
    ("client_status", jobs.client_status, cleaning.CLIENT_STATUS_SQL, False),
    ("status_history", jobs.status_history, cleaning.STATUS_HISTORY_SQL, False),
    ("lowest_loss_loan", jobs.lowest_loss_loan, reports.LOWEST_LOSS_LOAN_SQL, True),
    ("loan_group_counts", jobs.loan_group_counts, reports.LOAN_GROUP_COUNTS_SQL, False),
    ("monthly_drawdowns", jobs.monthly_drawdowns, reports.MONTHLY_DRAWDOWNS_SQL, False),
    ("writeoff_consistency", jobs.writeoff_consistency, reports.WRITEOFF_CONSISTENCY_SQL, False),
    ("date_quality", jobs.date_quality, reports.DATE_QUALITY_SQL, False),
    ("top_companies_by_month", jobs.top_companies_by_month, reports.TOP_COMPANIES_BY_MONTH_SQL, False),
    ("top_company_by_loans", jobs.top_company_by_loans, reports.TOP_COMPANY_BY_LOANS_SQL, True),
    ("company_portfolio", jobs.company_portfolio, reports.COMPANY_PORTFOLIO_SQL, False),
    ("namesake_companies", jobs.namesake_companies, reports.NAMESAKE_COMPANIES_SQL, False),
    ("surname_client_count", jobs.surname_client_count, reports.SURNAME_CLIENT_COUNT_SQL, False),
    ("surname_borrower_count", jobs.surname_borrower_count, reports.SURNAME_BORROWER_COUNT_SQL, False),
    ("surname_writeoff_count", jobs.surname_writeoff_count, reports.SURNAME_WRITEOFF_COUNT_SQL, False),
    ("surname_funnel", jobs.surname_funnel, reports.SURNAME_FUNNEL_SQL, False),
    ("surname_either_borrowers", jobs.surname_either_borrowers, reports.SURNAME_EITHER_BORROWERS_SQL, False),
    ("surname_either_detail", jobs.surname_either_detail, reports.SURNAME_EITHER_DETAIL_SQL, False),
    ("surname_pair_uptake", jobs.surname_pair_uptake, reports.SURNAME_PAIR_UPTAKE_SQL, False),
    ("surname_pair_totals", jobs.surname_pair_totals, reports.SURNAME_PAIR_TOTALS_SQL, False),
    ("top_surname_pair", jobs.top_surname_pair, reports.TOP_SURNAME_PAIR_SQL, False),
    ("surname_loss_table", jobs.surname_loss_table, reports.SURNAME_LOSS_TABLE_SQL, False),
    ("highest_loss_surname", jobs.highest_loss_surname, reports.HIGHEST_LOSS_SURNAME_SQL, True),
    ("highest_loss_loan", jobs.highest_loss_loan, reports.HIGHEST_LOSS_LOAN_SQL, True),
    ("city_portfolio", jobs.city_portfolio, reports.CITY_PORTFOLIO_SQL, False),
    ("portfolio_by_status", jobs.portfolio_by_status, reports.PORTFOLIO_BY_STATUS_SQL, False),
    ("status_matrix", jobs.status_matrix, reports.STATUS_MATRIX_SQL, False),
    ("client_lookup", jobs.client_lookup, lookup.CLIENT_LOOKUP_SQL, False),
    ("distinct_cities", jobs.distinct_cities, lookup.DISTINCT_CITIES_SQL, True),
    ("table_key_counts", jobs.table_key_counts, quality.TABLE_KEY_COUNTS_SQL, False),
    ("orphan_loans", jobs.orphan_loans, quality.ORPHAN_LOANS_SQL, False),
    ("duplicate_client_ids", jobs.duplicate_client_ids, quality.DUPLICATE_CLIENT_IDS_SQL, False),
    ("schema_violations", jobs.schema_violations, quality.SCHEMA_VIOLATIONS_SQL, False),
    ("client_lookup_layout", jobs.client_lookup_layout, lookup.CLIENT_LOOKUP_LAYOUT_SQL, False),
    ("portfolio_build", jobs.portfolio_build, build.PORTFOLIO_BUILD_SQL, False),
    ("vintage_loss_curve", jobs.vintage_loss_curve, vintages.VINTAGE_LOSS_CURVE_SQL, False),
    ("borrower_retention", jobs.borrower_retention, vintages.BORROWER_RETENTION_SQL, False),
    ("loss_forecast", jobs.loss_forecast, vintages.LOSS_FORECAST_SQL, False),
    ("status_by_month", jobs.status_by_month, vintages.STATUS_BY_MONTH_SQL, False),
    ("drawdowns_after_writeoff", jobs.drawdowns_after_writeoff, quality.DRAWDOWNS_AFTER_WRITEOFF_SQL, False),
    ("issuer_ratings", jobs.issuer_ratings, ratings.ISSUER_RATINGS_SQL, False),
    ("rated_employers", jobs.rated_employers, ratings.RATED_EMPLOYERS_SQL, False),
    ("surname_export", jobs.surname_export, export.SURNAME_EXPORT_SQL, False),
    ("scalar_subqueries", jobs.scalar_subqueries, reports.SURNAME_FUNNEL_SQL, False),
    ("borrower_flags_stream", jobs.borrower_flags_stream, cleaning.BORROWER_FLAGS_SQL, False),
    ("client_status_stream", jobs.client_status_stream, cleaning.CURRENT_CLIENT_STATUS_SQL, False),
    ("top_companies_by_month_stream", jobs.top_companies_by_month_stream, reports.TOP_COMPANIES_BY_MONTH_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference(spark, data_root, name, job, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql, ordered=ordered)
