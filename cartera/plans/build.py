"""The whole batch build: delivered files in, four published tables out.

Steps, in dependency order:

1. load the drawdown, client, company and issuer feeds from the landing lines;
2. clean the drawdowns (dates, fee) and publish them as ``drawdowns``;
3. derive each client's status from the *published* drawdowns (so the files
   are parsed once) and publish ``clients``;
4. clean the companies' tax IDs and publish ``companies``; publish ``issuers``.

Every run is a full rebuild into a new folder under the target.  The folder is
listed as the current copy once all four tables are complete, and
:func:`built_table` reads the newest copy listed: a run that stops partway
leaves readers on the copy before it, a rerun never doubles rows, and nothing
already published is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.plans.cleaning import clean_companies, clean_loans, client_status
from cartera.sources.landing import load_client_file, load_company_file, load_issuer_file, load_loan_file
from cartera.sources.sinks import list_copy, newest_copy, publish_table

BUILT_TABLES = ("drawdowns", "clients", "companies", "issuers")


def build_portfolio(lines: DataFrame, target: str) -> DataFrame:
    """Run the build over ``lines`` and publish it under ``target``; one row per table with its row count."""
    spark = lines.sparkSession
    target = target.rstrip("/")
    out = f"{target}/{uuid.uuid4().hex}"
    publish_table(clean_loans(load_loan_file(lines)), f"{out}/drawdowns")
    drawdowns = spark.read.parquet(f"{out}/drawdowns")
    publish_table(client_status(load_client_file(lines), drawdowns), f"{out}/clients")
    publish_table(clean_companies(load_company_file(lines)), f"{out}/companies")
    publish_table(load_issuer_file(lines), f"{out}/issuers")
    list_copy(spark, target, time.time_ns(), out)
    counts = [
        spark.read.parquet(f"{out}/{name}").agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
        for name in BUILT_TABLES
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def built_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One of :data:`BUILT_TABLES` from the newest complete build under ``target``."""
    copy = newest_copy(spark, target.rstrip("/"))
    if copy is None:
        raise FileNotFoundError(f"no complete build under {target}")
    return spark.read.parquet(f"{copy}/{name}")


PORTFOLIO_BUILD_SQL = """
SELECT CASE feed WHEN 'loans' THEN 'drawdowns' WHEN 'clients' THEN 'clients'
                 WHEN 'companies' THEN 'companies' ELSE 'issuers' END AS table_name,
       CAST(count(*) FILTER (WHERE line_no <> 1) AS BIGINT) AS n_rows
FROM landing_lines GROUP BY feed
"""
