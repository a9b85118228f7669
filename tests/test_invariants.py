"""Invariants across reports, partition counts and plan shapes."""

from __future__ import annotations

import re

import pytest

from cartera import jobs
from cartera.plans import reports
from cartera.plans.cleaning import client_status
from cartera.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_funnel_equals_its_three_counts(spark, data_root):
    d = f"{data_root}/odd"
    persons, loans = read_table(spark, d, "persons"), read_table(spark, d, "loans")
    for surname in ["Martínez", "LOPEZ", "nobody at all"]:
        funnel = reports.surname_funnel(persons, loans, surname).first()
        assert funnel["n_clients"] == reports.surname_client_count(persons, surname).first()["n_clients"]
        assert funnel["n_borrowers"] == reports.surname_borrower_count(persons, loans, surname).first()["n_borrowers"]
        assert funnel["n_written_off"] == reports.surname_writeoff_count(persons, loans, surname).first()["n_written_off"]
    empty = reports.surname_funnel(persons, loans, "nobody at all").first()
    assert tuple(empty) == (0, 0, 0)
    assert reports.surname_pair_uptake(persons, loans, "nobody", "at all").count() == 0


def test_client_status_keeps_every_row(spark, data_root):
    d = f"{data_root}/odd"
    persons = read_table(spark, d, "persons")
    assert client_status(persons, read_table(spark, d, "loans")).count() == persons.count()


@pytest.mark.parametrize("name", ["status_matrix", "company_portfolio", "top_surname_pair", "city_portfolio"])
def test_results_do_not_depend_on_partition_count(spark, data_root, name):
    d = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(getattr(jobs, name)(spark, d))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = _rows(getattr(jobs, name)(spark, d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_sorted_outputs_are_in_order(spark, data_root):
    cities = [r["city"] for r in jobs.distinct_cities(spark, f"{data_root}/odd").collect()]
    from cartera.functions.text import fold_text

    keys = [fold_text(c) for c in cities if c is not None]
    assert keys == sorted(keys)


PLANNED = ["top_companies_by_month", "status_matrix", "portfolio_by_status", "surname_funnel", "client_lookup",
           "load_loan_file", "company_portfolio", "orphan_loans"]


@pytest.mark.parametrize("name", PLANNED)
def test_plans_stay_in_the_jvm_and_avoid_cartesian_products(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in plan, (name, node)


def test_top_n_uses_window_group_limit(spark, data_root):
    df = jobs.top_companies_by_month(spark, f"{data_root}/sf0.001")
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_status_and_surname_reports_read_drawdowns_once_and_cut_them_down_first(spark, sf001):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    scans = lambda text: len(re.findall(r"Relation \[group_code#\d+,person_id#", text))
    assert scans(plan(jobs.status_matrix(spark, sf001))) == 1
    for report in (jobs.surname_borrower_count, jobs.surname_writeoff_count, jobs.surname_either_borrowers):
        text = plan(report(spark, sf001))
        assert scans(text) == 1
        drawdowns = text[text.index("LeftSemi") :].split("Relation")[0]
        assert "Aggregate" not in drawdowns, "only the surname's drawdowns are aggregated"


def test_status_matrix_keeps_no_table_of_clients(spark, data_root):
    plan = jobs.status_matrix(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan, "clients are counted in passing, not as distinct values"
    assert re.search(r"SortMergeJoin(\(skew=\w+\))? \[person_id#", plan), "the register is not sent to every executor"
