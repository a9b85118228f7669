"""Delivered files read from a folder, on made-up files."""

from __future__ import annotations

import os

from cartera.sources.folder import load_folder, read_lines


def test_files_of_both_charsets_and_separators(spark, scratch):
    files = {
        "loans": "h\nG1;é;\\N;\n\na\\;b;c\\\\;\"q\" \r\r\n".encode(),
        "clients": "h,h\r\n1,José’s,;\r\n".encode("cp1252"),
    }
    for feed, data in files.items():
        os.makedirs(f"{scratch}/feed={feed}")
        with open(f"{scratch}/feed={feed}/{feed}.csv", "wb") as file:
            file.write(data)
    with open(f"{scratch}/feed=loans/long.csv", "wb") as file:
        file.write(b"h\n" + b"".join(b"%d\n" % n for n in range(2, 20_001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        rows = load_folder(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    found = {(r.file_name, r.line_no): r.fields for r in rows if r.file_name != "long.csv"}
    assert found == {
        ("loans.csv", 2): ["G1", "é", None, ""],
        ("loans.csv", 3): [""],
        ("loans.csv", 4): ["a;b", "c\\", '"q" \r'],
        ("clients.csv", 2): ["1", "José’s", ";"],
    }
    assert sorted((r.line_no, r.fields) for r in rows if r.file_name == "long.csv") == [(n, [str(n)]) for n in range(2, 20_001)]


def test_lines_are_numbered_without_a_shuffle(spark, scratch):
    os.makedirs(f"{scratch}/feed=loans")
    with open(f"{scratch}/feed=loans/a.csv", "w") as file:
        file.write("h\na\n")
    plan = read_lines(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
