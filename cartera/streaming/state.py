"""Stateful streams over the drawdowns.

Drawdowns arrive as a stream, in any order and grouping, and late rows count
no matter how late: there is no watermark, so Spark keeps one state entry per
key (per borrower, or per month and company) in its state store, which is
checkpointed with the query's progress.

Each micro-batch emits the keys it changed (update mode) and ``foreachBatch``
appends them to a folder; nothing is ever deleted.  The current table is the
latest row of every key.  Because the measures only grow (counts, flags,
non-negative fees), the latest row is also the largest, which a plain hash
aggregation finds -- and a batch replayed after a failure appends the very same
rows again, which leaves every maximum unchanged, so replays cannot double count.

Every ``compact_every`` batches the writer opens a new folder that starts with
the latest row of every key, and lists it as the current one.  Batches append
to the current folder and readers read it alone, so neither looks at older
batches, however long the stream has run.  Older folders stay where they are;
retire them with the storage's own rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartera.functions.predicates import written_off_by_amount
from cartera.functions.money import SUM_TYPE
from cartera.functions.dates import parse_dmy
from cartera.functions.text import fold
from cartera.plans.cleaning import ACTIVE, BLOCKED, INACTIVE, fee_column
from cartera.plans.reports import rank_monthly_fees
from cartera.sources.schemas import LOANS
from cartera.sources.sinks import list_copy, newest_copy, publish_table
from cartera.sources.workspace import shared_dir


def loans_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drawdown rows as a stream; ``source`` is a folder or a glob of Parquet files."""
    reader = spark.readStream.schema(LOANS.struct)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


COMPACT_EVERY = 50
FLAG_KEYS, FLAG_MEASURES = ["person_id"], ["has_writeoff", "n_loans"]
FEE_KEYS, FEE_MEASURES = ["month", "company_name"], ["total_fee"]
STATUS_KEYS, STATUS_MEASURES = ["client_id"], ["level"]
# Types of all state columns, declared so that state without any row can be read.
STATE_TYPES = {
    "person_id": "long", "has_writeoff": "int", "n_loans": "long",
    "month": "int", "company_name": "string", "total_fee": SUM_TYPE,
    "client_id": "int", "level": "int",
}
# A person's status only ever moves up in this order.
STATUS_LEVELS = [INACTIVE, ACTIVE, BLOCKED]


def current_folder(spark: SparkSession, state_path: str, before: int | None = None) -> str:
    """The folder that holds the current rows; with ``before``, those that batch ``before`` adds to."""
    return newest_copy(spark, state_path, before=before) or f"{state_path}/start"


def latest_rows(spark: SparkSession, state_path: str, keys: list[str], measures: list[str],
                before: int | None = None) -> DataFrame:
    """The latest (largest) measures of every key."""
    columns = ", ".join(f"{c} {STATE_TYPES[c]}" for c in (*keys, *measures))
    rows = spark.read.schema(columns).parquet(current_folder(spark, state_path, before))
    return rows.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures])


def compact_state(spark: SparkSession, state_path: str, keys: list[str], measures: list[str], upto: int) -> str:
    """Open a new folder with the latest row of every key up to batch ``upto``; return it.

    It is listed only once complete, so a failure partway leaves the current folder as it was.
    """
    path = f"{state_path}/after-{upto}-{uuid.uuid4().hex}"
    publish_table(latest_rows(spark, state_path, keys, measures, before=upto), path)
    list_copy(spark, state_path, upto, path)
    return path


def _start(aggregated: DataFrame, state_path: str, checkpoint_path: str, name: str,
           available_now: bool, keys: list[str], measures: list[str], compact_every: int,
           changes: Callable[[DataFrame, int], DataFrame] | None = None) -> StreamingQuery:
    """Start appending the keys that each batch changed; ``changes`` turns a batch's rows into those to store."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = changes(batch, batch_id) if changes else batch
        spark = batch.sparkSession
        rows.write.mode("append").parquet(current_folder(spark, state_path, before=batch_id))
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_state(spark, state_path, keys, measures, batch_id)

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _flags(loans: DataFrame) -> DataFrame:
    return loans.groupBy("person_id").agg(
        F.max(written_off_by_amount().cast("int")).alias("has_writeoff"),
        F.count(F.lit(1)).alias("n_loans"),
    )


def start_borrower_flags(
    loans: DataFrame, state_path: str, checkpoint_path: str, available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Maintain per-borrower drawdown counts and write-off flags over a drawdown stream."""
    return _start(_flags(loans), state_path, checkpoint_path, "borrower_flags", available_now,
                  FLAG_KEYS, FLAG_MEASURES, compact_every)


def current_borrower_flags(spark: SparkSession, state_path: str) -> DataFrame:
    """Current per-borrower flags from the state folder written by :func:`start_borrower_flags`."""
    latest = latest_rows(spark, state_path, FLAG_KEYS, FLAG_MEASURES)
    return latest.select(
        "person_id", F.col("has_writeoff").cast("int").alias("has_writeoff"), F.col("n_loans").cast("long").alias("n_loans")
    )


def start_client_status(
    loans: DataFrame, persons: DataFrame, state_path: str, checkpoint_path: str, available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Publish each registered person's status as drawdowns arrive.

    The first batch publishes every person ID, later ones only the borrowers that they changed.  The distinct
    IDs are stored once when the stream starts, and every batch reads those.
    """
    shared_dir(persons.sparkSession)
    ids = persons.select("client_id").where(F.col("client_id").isNotNull()).distinct().checkpoint()

    def changes(batch: DataFrame, batch_id: int) -> DataFrame:
        joined = ids.join(batch, F.col("client_id").cast("long") == F.col("person_id"), "inner" if batch_id else "left")
        return joined.select("client_id", F.coalesce(F.col("has_writeoff") + 1, F.lit(0)).alias("level"))

    return _start(_flags(loans), state_path, checkpoint_path, "client_status", available_now,
                  STATUS_KEYS, STATUS_MEASURES, compact_every, changes)


def current_client_status(spark: SparkSession, state_path: str) -> DataFrame:
    """One row per distinct non-NULL person ID with its current status, from :func:`start_client_status`."""
    names = F.array(*[F.lit(name) for name in STATUS_LEVELS])
    latest = latest_rows(spark, state_path, STATUS_KEYS, STATUS_MEASURES)
    return latest.select("client_id", F.element_at(names, F.col("level") + 1).alias("status"))


def start_monthly_fees(
    loans: DataFrame, companies: DataFrame, state_path: str, checkpoint_path: str, available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Maintain fee totals per month and company name over a drawdown stream."""
    opened = parse_dmy("opened_raw")
    rows = loans.select(F.month(opened).alias("month"), fee_column(opened).alias("fee"), fold("group_code").alias("_lg"))
    comp = companies.select(fold("group_code").alias("_g"), "company_name").where(F.col("_g").isNotNull())
    # A stream-static join is per row; the only stateful operator is the aggregation.
    joined = rows.join(comp, rows["_lg"] == comp["_g"], "left")
    fees = joined.groupBy("month", "company_name").agg(F.sum("fee").cast(SUM_TYPE).alias("total_fee"))
    return _start(fees, state_path, checkpoint_path, "monthly_fees", available_now,
                  FEE_KEYS, FEE_MEASURES, compact_every)


def current_top_companies_by_month(spark: SparkSession, state_path: str, n: int = 2) -> DataFrame:
    """Current monthly top-``n`` fee ranking from the state folder of :func:`start_monthly_fees`."""
    latest = latest_rows(spark, state_path, FEE_KEYS, FEE_MEASURES)
    return rank_monthly_fees(latest.select("month", "company_name", F.col("total_fee").cast(SUM_TYPE).alias("total_fee")), n)
