"""The daily refresh ends with the tables of a full build, however files are grouped into runs."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartera import jobs
from cartera.plans import refresh
from cartera.plans.build import BUILT_TABLES, build_portfolio, built_table
from cartera.sources.sinks import newest_copy
from cartera.sources.tables import read_table


def content(df) -> tuple:
    """Columns, rows and a sum over all rows that any change would alter."""
    kinds = dict(df.dtypes)
    return kinds, df.agg(F.count("*"), F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)"))).first()


@pytest.fixture(scope="module")
def full_build(spark, data_root, tmp_path_factory):
    lines = read_table(spark, f"{data_root}/sf0.01", "landing_lines").cache()
    target = str(tmp_path_factory.mktemp("full"))
    build_portfolio(lines, target)
    return lines, {name: content(built_table(spark, target, name)) for name in BUILT_TABLES}


@pytest.mark.parametrize("order", ["arrival", "by chance", "clients first", "one run"])
def test_any_grouping_ends_with_the_full_build(spark, scratch, full_build, monkeypatch, order):
    lines, want = full_build
    monkeypatch.setattr(refresh, "MERGE_AFTER", 2)
    group = {
        "arrival": F.ntile(4).over(Window.orderBy("received_at", "file_name")), "by chance": F.pmod(F.xxhash64("file_name"), F.lit(3)) + 1,
        "clients first": F.when(F.col("feed") == "clients", 1).otherwise(2), "one run": F.lit(1),
    }[order]
    files = lines.groupBy("file_name", "feed").agg(F.min("received_at").alias("received_at")).withColumn("run", group).select("file_name", "run").cache()
    for run in range(1, 5):
        delivered = lines.join(files.where(F.col("run") <= run).select("file_name"), "file_name", "left_semi").select(lines.columns)
        refresh.refresh_portfolio(delivered, scratch)
    assert {name: content(refresh.refreshed_table(spark, scratch, name)) for name in BUILT_TABLES} == want


def test_a_stop_and_a_rerun_change_nothing(spark, scratch, full_build, monkeypatch):
    lines, want = full_build
    half = lines.where(F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0)
    assert refresh.refresh_portfolio(half, scratch)
    first = newest_copy(spark, scratch)
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "list_copy", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            refresh.refresh_portfolio(lines, scratch)
    assert newest_copy(spark, scratch) == first
    assert refresh.refresh_portfolio(lines, scratch)
    assert not refresh.refresh_portfolio(lines, scratch) and not refresh.refresh_portfolio(half, scratch)
    assert {name: content(refresh.refreshed_table(spark, scratch, name)) for name in BUILT_TABLES} == want


def test_earlier_lines_are_skipped_by_the_scan(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.01", "landing_lines")
    files = refresh.new_files(lines, None).orderBy(F.desc("since")).limit(2)
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # else the plan's text leaves filters out
    try:
        plan = refresh.lines_of(lines, files).select("line_no")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(received_at" in plan and "BroadcastHashJoin" in plan


def test_job_on_no_deliveries(spark, scratch):
    schema = "feed string, file_name string, received_at timestamp, line_no long, line binary"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/landing_lines.parquet")
    assert jobs.portfolio_refresh(spark, scratch, f"{scratch}/out").count() == 0
