"""Layouts change no result; the export, the build and the risk score behave."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
from decimal import Decimal
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cartera.functions.dates import parse_dmy
from cartera.plans import build, export, layouts, lookup, reports, risk
from cartera.plans.cleaning import borrower_totals
from cartera.sources.tables import read_table


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_lookup_layout_returns_same_search_results(spark, data_root, scratch):
    persons = read_table(spark, f"{data_root}/odd", "persons")
    lookup.store_lookup_layout(persons, f"{scratch}/persons")
    stored = spark.read.parquet(f"{scratch}/persons")
    assert _same(stored.select(*lookup.PERSON_COLUMNS), persons)
    assert _same(lookup.client_lookup(stored), lookup.client_lookup(persons))
    one = lookup.find_clients(stored, equals={"paternal_surname": "López"})
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "paternal_key" in plan and "PushedFilters: [IsNotNull(paternal_key), EqualTo(paternal_key,lopez)]" in plan
    assert _same(one.select(*lookup.PERSON_COLUMNS), lookup.find_clients(persons, equals={"paternal_surname": "LOPEZ"}))


def test_bucketed_loans_keep_rows_and_skip_the_shuffle(spark, data_root, scratch):
    loans = read_table(spark, f"{data_root}/odd", "loans")
    stored = layouts.store_loans_by_person(loans, "loans_by_person_test", f"{scratch}/loans")
    assert _same(stored, loans)
    summary = borrower_totals(stored)
    assert _same(summary, borrower_totals(loans))
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_surname_export_round_trip(spark, scratch):
    # Made-up register rows: one surname with a comma and a quote, one with repeats.
    persons = spark.createDataFrame(
        [
            (1, "A", None, 'O"Neil, Jr', None, "X"),
            (2, "B", None, "Pérez", None, "X"),
            (3, "C", None, "PEREZ", None, "X"),
            (4, "D", None, "perez", None, "X"),
        ],
        "client_id int, first_name string, middle_name string, paternal_surname string, "
        "maternal_surname string, city string",
    )
    loans = spark.createDataFrame(
        [("G1", 2, "01/01/2021", Decimal("1.00"), None, None), ("G1", 3, "01/01/2021", Decimal("1.00"), None, None)],
        "group_code string, person_id long, opened_raw string, amount decimal(15,2), writeoff_raw string, "
        "writeoff_amount decimal(15,2)",
    )
    summary = export.surname_summary(persons, loans)
    got = {r["paternal_surname"]: (r["n_clients"], r["has_loans"], r["n_with_loans"]) for r in summary.collect()}
    assert got == {'O"Neil, Jr': (1, 0, 0), "PEREZ": (3, 1, 2)}
    path = f"{scratch}/export"
    export.export_surname_summary(summary, path)
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text.splitlines()[0] == '"Apellido_Paterno","Cantidad_personas","Pers c/disp"'
    assert '"O""Neil, Jr","1","0"' in text.splitlines()
    assert "\r" not in text
    with open(files[0], encoding="utf-8", newline="") as fh:
        rows = list(csv.reader(fh))
    assert sorted(rows[1:]) == sorted([['O"Neil, Jr', "1", "0"], ["PEREZ", "3", "1"]])
    try:
        export.export_surname_summary(summary, path)
        raised = False
    except Exception:
        raised = True
    assert raised, "an existing export must not be overwritten"


def test_build_is_repeatable(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/odd", "landing_lines")
    first = {r["table_name"]: r["n_rows"] for r in build.build_portfolio(lines, f"{scratch}/one").collect()}
    again = {r["table_name"]: r["n_rows"] for r in build.build_portfolio(lines, f"{scratch}/two").collect()}
    assert first == again
    for name in build.BUILT_TABLES:
        assert _same(build.built_table(spark, f"{scratch}/one", name), build.built_table(spark, f"{scratch}/two", name))
    assert set(first) == set(build.BUILT_TABLES)
    counts = lines.where("line_no != 1").groupBy("feed").count().collect()
    by_feed = {r["feed"]: r["count"] for r in counts}
    assert first["drawdowns"] == by_feed["loans"] and first["clients"] == by_feed["clients"]
    clients = build.built_table(spark, f"{scratch}/one", "clients")
    assert {"status", "issues", "file_name"} <= set(clients.columns)
    assert "fee" in build.built_table(spark, f"{scratch}/one", "drawdowns").columns
    assert "tax_id" in build.built_table(spark, f"{scratch}/one", "companies").columns


def test_readers_keep_the_last_complete_build(spark, data_root, scratch, monkeypatch):
    lines = read_table(spark, f"{data_root}/odd", "landing_lines")
    with pytest.raises(FileNotFoundError):
        build.built_table(spark, scratch, "clients")
    build.build_portfolio(lines, scratch)
    before = build.built_table(spark, scratch, "clients").inputFiles()

    def stop(_):
        raise InterruptedError("stopped before the last tables")

    with monkeypatch.context() as patch:
        patch.setattr(build, "load_company_file", stop)
        with pytest.raises(InterruptedError):
            build.build_portfolio(lines, scratch)
    assert build.built_table(spark, scratch, "clients").inputFiles() == before
    build.build_portfolio(lines, scratch)
    assert build.built_table(spark, scratch, "clients").inputFiles() != before
    assert all(os.path.exists(urlparse(f).path) for f in before), "a published table must never be replaced"


def test_risk_score_beats_chance_on_held_out_drawdowns(spark, data_root):
    loans = read_table(spark, f"{data_root}/sf0.01", "loans")
    split = risk.default_split_date(loans)
    scored = risk.writeoff_risk_score(loans, split)
    assert scored.where(F.col("opened_date") < F.lit(split)).count() == 0
    assert scored.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    assert risk.held_out_auc(scored) > 0.6
    undated = scored.where("opened_date IS NULL")
    assert undated.count() == loans.where(parse_dmy("opened_raw").isNull()).count() > 0
    assert undated.where("risk_score IS NOT NULL").count() == 0


def test_nothing_to_learn_from_gives_no_scores(spark):
    types = "group_code string, person_id long, opened_raw string, amount decimal(15,2), writeoff_raw string, writeoff_amount decimal(15,2)"
    row = ("G1", 1, "05/05/2022", None, None, None)  # made up
    frame = lambda *rows: spark.createDataFrame(rows, types)
    assert risk.writeoff_risk_score(frame()).collect() == []
    for rows in (frame((*row[:2], "nunca", *row[3:])), frame(row, row)):
        scored = risk.writeoff_risk_score(rows)
        assert scored.columns[-1] == "risk_score" and {r.risk_score for r in scored.collect()} == {None}


def test_risk_features_know_nothing_of_later_days(spark):
    split = dt.date(2020, 6, 1)
    # Made-up drawdowns: company, person, opened, amount, written off on, written-off amount.
    past = [
        ("A", 1, "01/01/2020", 100, "01/02/2020", 50), ("A", 1, "01/03/2020", 100, None, None),
        ("A", 2, "01/04/2020", 100, "01/07/2020", 70), ("B", 1, "01/05/2020", 100, "01/05/2019", 10),
    ]
    later = [("A", 1, "01/06/2020", 100, "02/06/2020", 100), ("B", 2, "05/06/2020", 100, None, None)]
    types = "group_code string, person_id long, opened_raw string, amount int, writeoff_raw string, writeoff_amount int"
    features = lambda rows: risk.risk_features(spark.createDataFrame(rows, types), split).where("is_train").orderBy("opened_date")
    known = features(past + later).drop("written_off", "writeoff_amount").collect()
    changed = [r if r[1] != 2 else (*r[:4], None, None) for r in past]
    assert known == features(changed).drop("written_off", "writeoff_amount").collect()
    assert [(r["label"], r["prior_loans"], r["prior_writeoffs"]) for r in known] == [(1, 0, 0), (0, 1, 1), (0, 0, 0), (1, 2, 1)]


def test_top_companies_with_larger_n_nests(spark, data_root):
    d = f"{data_root}/sf0.01"
    loans, companies = read_table(spark, d, "loans"), read_table(spark, d, "companies")
    two = reports.top_companies_by_month(loans, companies, n=2)
    five = reports.top_companies_by_month(loans, companies, n=5)
    assert _same(two, five.where("rank <= 2"))


def test_unescaped_export_form(spark, scratch):
    from cartera.sources.sinks import export_unescaped

    # Made-up rows: a quote inside a field and a NULL.
    df = spark.createDataFrame([("O\"Neil", 1), (None, 2)], "name string, n int")
    export_unescaped(df, f"{scratch}/legacy", header=["Nombre", "N"])
    files = glob.glob(f"{scratch}/legacy/part-*")
    text = "".join(open(f, encoding="utf-8").read() for f in files)
    assert text.splitlines()[0] == '"Nombre","N"'
    assert sorted(text.splitlines()[1:]) == sorted(['"O"Neil","1"', 'NULL,"2"'])


def test_bucket_count_keeps_to_the_limit_and_a_hot_borrower_spans_files(spark, scratch):
    spark.conf.set("spark.sql.sources.bucketing.maxBuckets", 4)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        # Made-up drawdowns: nearly all belong to borrower 7.
        loans = spark.range(0, 400_000, 1, 12).selectExpr("if(id % 100 = 0, id, 7) AS person_id", "uuid() AS group_code")
        stored = layouts.store_loans_by_person(loans, "loans_by_hot_person", f"{scratch}/hot")
        assert stored.count() == 400_000
        assert stored.where("person_id = 7").select("_metadata.file_name").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.maxBuckets")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_risk_score_reads_dates_and_features_by_columns(spark):
    types = "group_code string, person_id long, opened_raw string, amount decimal(15,2), writeoff_raw string, writeoff_amount decimal(15,2)"
    days = [f"{d:02}/01/2022" for d in range(1, 11)] + ["sin fecha"]
    rows = spark.createDataFrame([("G1", i, day, None, day if i % 2 else None, Decimal(i % 2)) for i, day in enumerate(days)], types)
    scored = risk.writeoff_risk_score(rows, dt.date(2022, 1, 9))
    assert scored.count() == 3 and scored.where("risk_score IS NULL").count() == 1
    assert "ExistingRDD" not in scored._jdf.queryExecution().executedPlan().toString()
