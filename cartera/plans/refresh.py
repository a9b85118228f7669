"""The daily job: load only the files that are new and bring the published portfolio up to date.

A refresh publishes a new copy of the portfolio under the target folder.  It consists of

* ``drawdowns``, ``companies`` and ``issuers``: the rows of the new files, stored beside the rows of
  earlier copies, which stay where they are; every :data:`MERGE_AFTER` refreshes all parts of a table
  are written into one;
* ``clients``: all client rows with their statuses.  Earlier rows change only if the new drawdowns raise
  their status, new rows are looked up among all borrowers;
* ``borrowers``: one row per borrower with the level of their status, so that no drawdown is read again;
* ``files``: the names of all files loaded so far, and ``parts``: the folders that make up each table.

A copy is listed when all of it is complete.  A run that stops partway leaves readers and later runs on
the copy before it, and a run without new files publishes nothing, so any run may be repeated.  Statuses
only ever rise (INACTIVO, ACTIVO, BLOQUEADO) and rows are only added, so the tables do not depend on how
the files were grouped into runs or on their order.

Run one refresh of a target at a time.  Should two overlap, the later one to finish is what readers see,
and the files that only the other one loaded are loaded again by the next.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.functions.predicates import written_off_by_amount
from cartera.operators.joins import small_or_shuffled
from cartera.plans.cleaning import ACTIVE, BLOCKED, INACTIVE, clean_companies, clean_loans
from cartera.sources.landing import load_client_file, load_company_file, load_issuer_file, load_loan_file
from cartera.sources.sinks import list_copy, newest_copy, publish_table

# Refreshes after which the parts of a table are written into one.
MERGE_AFTER = 50
STATUSES = [INACTIVE, ACTIVE, BLOCKED]
APPENDED = {
    "drawdowns": lambda lines: clean_loans(load_loan_file(lines)),
    "companies": lambda lines: clean_companies(load_company_file(lines)),
    "issuers": load_issuer_file,
}


def new_files(lines: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """``file_name`` and ``since`` (when it arrived) of the files among ``lines`` that are not in ``loaded``."""
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("since"))
    return files if loaded is None else files.join(loaded, "file_name", "left_anti")


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of ``files``; stored lines that arrived before any of them are skipped without being read."""
    n, dated, since = files.agg(F.count("*"), F.count("since"), F.min(F.unix_micros("since"))).first()
    if n and n == dated:
        lines = lines.where(F.col("received_at") >= F.timestamp_micros(F.lit(since)))
    return lines.join(small_or_shuffled(files.select("file_name"), n), "file_name", "left_semi")


def borrower_levels(drawdowns: DataFrame) -> DataFrame:
    """Per borrower 1, or 2 if anything was written off."""
    return drawdowns.groupBy("person_id").agg(F.max(F.when(written_off_by_amount(), 2).otherwise(1)).alias("level"))


def with_level(clients: DataFrame, levels: DataFrame, level: Column) -> DataFrame:
    """``clients`` with the status of ``level``, or of their ID in ``levels`` if that is higher."""
    found = levels.select(F.col("person_id").alias("_person"), F.col("level").alias("_level"))
    joined = clients.join(found, F.col("client_id").cast("long") == F.col("_person"), "left")
    status = F.element_at(F.array(*map(F.lit, STATUSES)), F.greatest(level, F.coalesce("_level", F.lit(0))).cast("int") + 1)
    return joined.withColumn("status", status).drop("_person", "_level")


def refresh_portfolio(lines: DataFrame, target: str) -> bool:
    """Load the files among ``lines`` that ``target`` does not have yet; False if there is nothing to do."""
    spark, target = lines.sparkSession, target.rstrip("/")
    before, out = newest_copy(spark, target), f"{target}/{uuid.uuid4().hex}"

    def published(rows: DataFrame, name: str) -> DataFrame:
        publish_table(rows, f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    known = spark.read.parquet(f"{before}/files") if before else None
    files = published(new_files(lines, known), "new_files")
    if before and files.isEmpty():
        return False
    new = lines_of(lines, files)
    parts = {}
    for name, load in APPENDED.items():
        published(load(new), name)
        parts[name] = [*(_parts(spark, before, name) if before else []), f"{out}/{name}"]
        if len(parts[name]) > MERGE_AFTER:
            published(spark.read.parquet(*parts[name]), f"all_{name}")
            parts[name] = [f"{out}/all_{name}"]

    changed = borrower_levels(spark.read.parquet(f"{out}/drawdowns"))
    clients = load_client_file(new)
    if before:
        levels = spark.read.parquet(f"{before}/borrowers").unionByName(changed).groupBy("person_id").agg(F.max("level").alias("level"))
        earlier = spark.read.parquet(f"{before}/clients")
        level = F.array_position(F.array(*map(F.lit, STATUSES)), F.col("status")) - 1
        clients = with_level(earlier, changed, level).unionByName(with_level(clients, published(levels, "borrowers"), F.lit(0)))
    else:
        clients = with_level(clients, published(changed, "borrowers"), F.lit(0))
    published(clients, "clients")
    parts["clients"] = [f"{out}/clients"]

    names = files.select("file_name")
    published(known.unionByName(names) if before else names, "files")
    rows = [F.struct(F.lit(name).alias("table_name"), F.lit(path).alias("path")) for name, paths in parts.items() for path in paths]
    published(spark.range(1).select(F.inline(F.array(*rows))), "parts")
    list_copy(spark, target, time.time_ns(), out)
    return True


def _parts(spark: SparkSession, copy: str, name: str) -> list[str]:
    """Folders that make up a table in a copy; as many as there were refreshes since the last merge."""
    return sorted(r.path for r in spark.read.parquet(f"{copy}/parts").where(F.col("table_name") == name).collect())


def refreshed_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """``drawdowns``, ``clients``, ``companies`` or ``issuers`` as of the newest complete refresh of ``target``."""
    copy = newest_copy(spark, target.rstrip("/"))
    if copy is None:
        raise FileNotFoundError(f"no complete refresh under {target}")
    return spark.read.parquet(*_parts(spark, copy, name))
