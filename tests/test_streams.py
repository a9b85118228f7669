"""Streams end where the batch jobs end, also across a stop and restart."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cartera import jobs
from cartera.plans.cleaning import borrower_flags, client_status
from cartera.plans.reports import top_companies_by_month
from cartera.sources import landing
from cartera.sources.tables import read_table, table_glob
from cartera.streaming import ingest, state


def _deliver(table: pa.Table, folder: str, name: str) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loan_file_stream_survives_restart(spark, data_root, scratch):
    source = f"{data_root}/sf0.01/landing_lines.parquet"
    lines = pq.read_table(source)
    files = sorted(set(lines.column("file_name").to_pylist()))
    landing_dir, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    # First delivery: the first half of the files, then stop.
    first = [f for i, f in enumerate(files) if i % 2 == 0]
    mask = pa.compute.is_in(lines.column("file_name"), pa.array(first))
    _deliver(lines.filter(mask), landing_dir, "part-0.parquet")
    ingest.ingest_available(spark, landing_dir, "loans", table, checkpoint)
    # Restart with the same checkpoint after the rest arrives, plus a rerun with nothing new.
    _deliver(lines.filter(pa.compute.invert(mask)), landing_dir, "part-1.parquet")
    ingest.ingest_available(spark, landing_dir, "loans", table, checkpoint)
    result = ingest.ingest_available(spark, landing_dir, "loans", table, checkpoint)
    expected = landing.load_loan_file(read_table(spark, f"{data_root}/sf0.01", "landing_lines"))
    assert result.groupBy("file_name", "line_no").count().where("count > 1").count() == 0
    assert _same(result, expected)


def test_client_file_stream_matches_batch_loader(spark, data_root, scratch):
    result = ingest.ingest_available(
        spark, f"{data_root}/odd/landing_lines*.parquet", "clients", f"{scratch}/t", f"{scratch}/ck"
    )
    expected = landing.load_client_file(read_table(spark, f"{data_root}/odd", "landing_lines"))
    assert _same(result, expected)


def _split_loans(data_root, scratch, parts=3):
    loans = pq.read_table(f"{data_root}/odd/loans.parquet")
    n = loans.num_rows
    folder = f"{scratch}/loans"
    pieces = []
    for i in range(parts):
        pieces.append(loans.slice(i * n // parts, (i + 1) * n // parts - i * n // parts))
    return folder, pieces


def test_borrower_flags_stream_with_restart_equals_batch(spark, data_root, scratch):
    folder, pieces = _split_loans(data_root, scratch)
    state_dir, checkpoint = f"{scratch}/state", f"{scratch}/ck"
    for i, piece in enumerate(pieces):
        # Later pieces arrive after a stop; rows are late relative to earlier ones.
        _deliver(piece, folder, f"loans-{len(pieces) - i}.parquet")
        q = state.start_borrower_flags(state.loans_stream(spark, folder, max_files_per_trigger=1), state_dir, checkpoint)
        q.awaitTermination()
    current = state.current_borrower_flags(spark, state_dir)
    assert _same(current, borrower_flags(read_table(spark, f"{data_root}/odd", "loans")))


def test_client_status_stream_equals_batch(spark, data_root, scratch):
    folder, pieces = _split_loans(data_root, scratch, parts=3)
    persons = read_table(spark, f"{data_root}/odd", "persons")
    for i, piece in enumerate(pieces):
        _deliver(piece, folder, f"loans-{i}.parquet")
        loans = state.loans_stream(spark, folder)
        state.start_client_status(
            loans, persons, f"{scratch}/state", f"{scratch}/ck", compact_every=2
        ).awaitTermination()
    current = state.current_client_status(spark, f"{scratch}/state")
    batch = (
        client_status(persons, read_table(spark, f"{data_root}/odd", "loans"))
        .where(F.col("client_id").isNotNull())
        .select("client_id", "status")
        .distinct()
    )
    assert _same(current, batch)


def test_top_companies_stream_equals_batch(spark, data_root, scratch):
    folder, pieces = _split_loans(data_root, scratch, parts=2)
    companies = read_table(spark, f"{data_root}/odd", "companies")
    for i, piece in enumerate(pieces):
        _deliver(piece, folder, f"loans-{i}.parquet")
        q = state.start_monthly_fees(state.loans_stream(spark, folder), companies, f"{scratch}/s", f"{scratch}/ck")
        q.awaitTermination()
    current = state.current_top_companies_by_month(spark, f"{scratch}/s")
    batch = top_companies_by_month(read_table(spark, f"{data_root}/odd", "loans"), companies)
    assert _same(current, batch)


def test_compacted_state_equals_batch_and_prunes_old_batches(spark, data_root, scratch):
    folder, pieces = _split_loans(data_root, scratch, parts=3)
    state_dir, checkpoint = f"{scratch}/state", f"{scratch}/ck"
    for i, piece in enumerate(pieces):
        _deliver(piece, folder, f"loans-{i}.parquet")
        # A snapshot after every second batch; the third batch stays uncompacted.
        q = state.start_borrower_flags(
            state.loans_stream(spark, folder, max_files_per_trigger=1), state_dir, checkpoint, compact_every=2
        )
        q.awaitTermination()
    assert [r["version"] for r in spark.read.parquet(f"{state_dir}/_copies").collect()] == [1]
    current = state.current_borrower_flags(spark, state_dir)
    assert _same(current, borrower_flags(read_table(spark, f"{data_root}/odd", "loans")))
    files = current.inputFiles()
    assert files and all("/after-1-" in f for f in files), "only the newest folder is read"


def test_compacted_fee_state_equals_batch(spark, data_root, scratch):
    folder, pieces = _split_loans(data_root, scratch, parts=3)
    companies = read_table(spark, f"{data_root}/odd", "companies")
    for i, piece in enumerate(pieces):
        _deliver(piece, folder, f"loans-{i}.parquet")
        q = state.start_monthly_fees(
            state.loans_stream(spark, folder, max_files_per_trigger=1), companies, f"{scratch}/s", f"{scratch}/ck",
            compact_every=1,
        )
        q.awaitTermination()
    assert sorted(r["version"] for r in spark.read.parquet(f"{scratch}/s/_copies").collect()) == [0, 1, 2]
    current = state.current_top_companies_by_month(spark, f"{scratch}/s")
    batch = top_companies_by_month(read_table(spark, f"{data_root}/odd", "loans"), companies)
    assert _same(current, batch)


def test_state_of_an_empty_table_is_empty(spark, scratch):
    loans = read_table(spark, os.environ["TEST_DATA_DIR"] + "/odd", "loans")
    loans.limit(0).write.parquet(f"{scratch}/loans.parquet")
    loans.limit(5).write.parquet(f"{scratch}/loans_backup.parquet")  # a neighbour that is not part of the table
    source = state.loans_stream(spark, table_glob(scratch, "loans"))
    state.start_borrower_flags(source, f"{scratch}/state", f"{scratch}/checkpoint").awaitTermination()
    if os.path.exists(f"{scratch}/state"):
        assert state.current_borrower_flags(spark, f"{scratch}/state").count() == 0


def test_stream_job_goes_on_in_a_named_folder(spark, data_root, scratch):
    loans = read_table(spark, f"{data_root}/odd", "loans")
    read_table(spark, f"{data_root}/odd", "persons").write.parquet(f"{scratch}/persons.parquet")
    loans.write.parquet(f"{scratch}/loans.parquet")
    first = jobs.client_status_stream(spark, scratch, f"{scratch}/run").collect()
    files = spark.read.parquet(f"{scratch}/run/table/start").inputFiles()
    again = jobs.client_status_stream(spark, scratch, f"{scratch}/run")
    assert sorted(map(str, again.collect())) == sorted(map(str, first))
    assert spark.read.parquet(f"{scratch}/run/table/start").inputFiles() == files, "nothing was read twice"


def test_replayed_batch_changes_nothing(spark, data_root, scratch):
    folder, pieces = _split_loans(data_root, scratch, parts=2)
    for i, piece in enumerate(pieces):
        _deliver(piece, folder, f"loans-{i}.parquet")
        source = state.loans_stream(spark, folder)
        state.start_borrower_flags(source, f"{scratch}/state", f"{scratch}/ck", compact_every=2).awaitTermination()
    # As after a stop between storing the batch and recording its end.
    os.rename(f"{scratch}/ck/commits/1", f"{scratch}/commit-1")
    os.rename(f"{scratch}/ck/commits/.1.crc", f"{scratch}/commit-1.crc")
    source = state.loans_stream(spark, folder)
    state.start_borrower_flags(source, f"{scratch}/state", f"{scratch}/ck", compact_every=2).awaitTermination()
    assert spark.read.parquet(f"{scratch}/state/_copies").count() == 2
    current = state.current_borrower_flags(spark, f"{scratch}/state")
    assert _same(current, borrower_flags(read_table(spark, f"{data_root}/odd", "loans")))


def test_stream_jobs_accept_an_empty_table(spark, data_root, scratch):
    for name in ("persons", "companies", "loans"):
        table = read_table(spark, f"{data_root}/odd", name)
        (table.limit(0) if name == "loans" else table).write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.borrower_flags_stream(spark, scratch).count() == 0
    assert jobs.top_companies_by_month_stream(spark, scratch).count() == 0
    statuses = jobs.client_status_stream(spark, scratch)
    persons = read_table(spark, scratch, "persons").where("client_id IS NOT NULL")
    assert statuses.count() == persons.select("client_id").distinct().count()
    assert [r["status"] for r in statuses.select("status").distinct().collect()] == ["INACTIVO"]
