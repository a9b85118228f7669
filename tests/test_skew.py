"""Reports stay exact when one borrower, company and surname hold a third of the rows."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartera import jobs
from cartera.plans import cleaning, quality, reports
from cartera.sources.schemas import COMPANIES, LOANS, PERSONS
from tests.oracle import assert_same


def _write(folder: str, name: str, rows: list[tuple], spec) -> None:
    columns = {f.name: [r[i] for r in rows] for i, f in enumerate(spec.fields)}
    types = {
        "string": pa.string(),
        "bigint": pa.int64(),
        "int": pa.int32(),
        "decimal(15,2)": pa.decimal128(15, 2),
    }
    schema = pa.schema([(f.name, types[f.dtype.simpleString()]) for f in spec.fields])
    pq.write_table(pa.table(columns, schema=schema), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    rnd = random.Random(3)
    loans = []
    for i in range(9000):
        hot = i % 3 == 0
        person = 1 if hot else rnd.randint(2, 400)
        code = "G0001" if i % 3 == 1 else rnd.choice(["G0002", "g0003", "G0004 ", "G0005", "", "ZZZ"])
        amount = Decimal(rnd.randint(0, 500000)) / 100
        wo = rnd.choice([None, Decimal("0.00"), amount / 3 if amount else Decimal("1.00")])
        wo = None if wo is None else Decimal(wo).quantize(Decimal("0.01"))
        opened = rnd.choice(["05/03/2021", "5/3/21", " 01/12/2019", "31/02/2022", "sin fecha", "15/05/2021 x"])
        written = rnd.choice([None, "", "01/01/2000", "10/10/2022", "N/A"])
        loans.append((code, person, opened, amount, written, wo))
    # Made-up register rows: a hot surname on a third of them, repeated IDs, NULL IDs.
    persons = []
    for pid in range(0, 420):
        surname = "Martínez" if pid % 3 == 0 else rnd.choice(["LOPEZ", "López", "Peña", "PENA ", "Ruiz"])
        maternal = rnd.choice([None, "GONZALEZ", "González", "martinez"])
        city = rnd.choice(["LEON", "León", "LEON ", "PUEBLA"])
        client = None if pid == 0 else pid
        persons.append((client, "JUAN", None, surname, maternal, city))
        if pid % 10 == 1:
            persons.append((client, "Juan", "", surname.upper(), maternal, city))
    companies = [
        ("G0001", "Activo", "Hot Company", "x"),
        ("g0001", "ACTIVO ", "Hot Company", None),
        ("G0002", None, "Namesake", None),
        ("G0003", "Inactivo", "namesake", "y"),
        ("G0004", "Suspendido", "Other", None),
        (None, "Activo", "No code", None),
    ]
    _write(folder, "loans", loans, LOANS)
    _write(folder, "persons", persons, PERSONS)
    _write(folder, "companies", companies, COMPANIES)
    return folder


CASES = [
    ("borrower_totals", jobs.borrower_totals, cleaning.BORROWER_TOTALS_SQL),
    ("client_status", jobs.client_status, cleaning.CLIENT_STATUS_SQL),
    ("portfolio_by_status", jobs.portfolio_by_status, reports.PORTFOLIO_BY_STATUS_SQL),
    ("status_matrix", jobs.status_matrix, reports.STATUS_MATRIX_SQL),
    ("company_portfolio", jobs.company_portfolio, reports.COMPANY_PORTFOLIO_SQL),
    ("city_portfolio", jobs.city_portfolio, reports.CITY_PORTFOLIO_SQL),
    ("surname_funnel", jobs.surname_funnel, reports.SURNAME_FUNNEL_SQL),
    ("surname_either_detail", jobs.surname_either_detail, reports.SURNAME_EITHER_DETAIL_SQL),
    ("surname_loss_table", jobs.surname_loss_table, reports.SURNAME_LOSS_TABLE_SQL),
    ("top_companies_by_month", jobs.top_companies_by_month, reports.TOP_COMPANIES_BY_MONTH_SQL),
    ("top_surname_pair", jobs.top_surname_pair, reports.TOP_SURNAME_PAIR_SQL),
    ("orphan_loans", jobs.orphan_loans, quality.ORPHAN_LOANS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_reports_exact_under_skew(spark, skewed, name, job, sql):
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        assert_same(job(spark, skewed), skewed, sql)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_borrower_is_pre_aggregated_before_the_shuffle(spark, skewed):
    plan = jobs.borrower_totals(spark, skewed)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan
