"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from cartera.plans.cleaning import client_status
from cartera.plans.reports import LOSS_QUANTILES, approx_clients_by_status, approx_loss_quantiles
from cartera.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_clients_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    persons, loans = read_table(spark, d, "persons"), read_table(spark, d, "loans")
    exact = {}
    for r in client_status(persons, loans).where("client_id IS NOT NULL").select("status", "client_id").distinct().collect():
        exact[r["status"]] = exact.get(r["status"], 0) + 1
    approx = {r["status"]: r["n_clients"] for r in approx_clients_by_status(persons, loans).collect()}
    assert set(approx) >= set(exact)
    for status, n in exact.items():
        assert abs(approx[status] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loss_quantiles_rank_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    table = pq.read_table(f"{d}/loans.parquet").to_pylist()
    losses = sorted(
        float(r["writeoff_amount"]) * 100.0 / float(r["amount"])
        for r in table
        if r["writeoff_amount"] is not None and r["writeoff_amount"] > 0 and r["amount"] > 0
    )
    n = len(losses)
    got = {r["q"]: r["loss_pct"] for r in approx_loss_quantiles(read_table(spark, d, "loans")).collect()}
    assert sorted(got) == sorted(LOSS_QUANTILES)
    for q, value in got.items():
        low = losses[max(0, int((q - 0.01) * n) - 1)]
        high = losses[min(n - 1, int((q + 0.01) * n))]
        assert low - 1e-9 <= value <= high + 1e-9, (q, value, low, high)
