"""The delimited-file loaders against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartera.sources import landing
from cartera.sources.schemas import FEEDS, LANDING_LINES
from cartera.sources.tables import read_table


def _decode(raw: bytes, charset: str) -> str:
    if charset == "UTF-8":
        return raw.decode("utf-8", errors="replace")
    out = []
    for b in raw:
        try:
            out.append(bytes([b]).decode("cp1252"))
        except UnicodeDecodeError:
            out.append(chr(b))
    return "".join(out)


def _split(text: str, sep: str) -> list[str | None]:
    fields, cur, raw, i = [], [], [], 0
    while i < len(text):
        ch = text[i]
        if ch == "\\" and i + 1 < len(text):
            nxt = text[i + 1]
            raw.append(ch + nxt)
            cur.append(nxt if nxt in (sep, "\\") else ch + nxt)
            i += 2
            continue
        if ch == sep:
            fields.append(None if "".join(raw) == "\\N" else "".join(cur))
            cur, raw = [], []
        else:
            cur.append(ch)
            raw.append(ch)
        i += 1
    fields.append(None if "".join(raw) == "\\N" else "".join(cur))
    return fields


def _number(value, dtype, issues, integer_only):
    if value is None:
        return None
    pattern = r" *[+-]?\d+ *" if integer_only else r" *[+-]?(\d+(\.\d*)?|\.\d+) *"
    if not re.fullmatch(pattern, value):
        issues.add("bad_number")
        return 0 if dtype != "decimal" else Decimal("0.00")
    try:
        d = Decimal(value.strip())
    except InvalidOperation:
        issues.add("bad_number")
        return 0
    if dtype == "decimal":
        q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if abs(q) >= Decimal(10) ** 13:
            issues.add("bad_number")
            return Decimal("0.00")
        return q
    n = int(d.quantize(Decimal("1"), rounding=ROUND_HALF_UP))
    limit = 2**31 if dtype == "int" else 2**63
    if not -limit <= n < limit:
        issues.add("bad_number")
        return 0
    return n


def reference_load(line: bytes, feed: str):
    spec = FEEDS[feed]
    text = _decode(line, spec.charset)
    if text.endswith("\r"):
        text = text[:-1]
    fields = _split(text, spec.separator)
    issues = set()
    if len(fields) < len(spec.fields):
        issues.add("missing_field")
    if len(fields) > len(spec.fields):
        issues.add("extra_field")
    out = []
    for i, field in enumerate(spec.fields):
        value = fields[i] if i < len(fields) else None
        kind = field.dtype.simpleString()
        if kind == "string":
            if value is not None and field.length is not None and len(value) > field.length:
                issues.add("truncated")
                value = value[: field.length]
            if value is None and field.required:
                issues.add("null_in_required")
                value = ""
        else:
            dtype = "decimal" if kind.startswith("decimal") else kind
            value = _number(value, dtype, issues, integer_only=(kind == "int"))
            if value is None and field.required:
                issues.add("null_in_required")
                value = Decimal("0.00") if dtype == "decimal" else 0
        out.append(value)
    return out, sorted(issues)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed", ["loans", "clients", "companies", "issuers"])
def test_loader_matches_reference_reading(spark, data_root, folder, feed):
    data_dir = f"{data_root}/{folder}"
    lines = read_table(spark, data_dir, "landing_lines")
    got = {
        (r["file_name"], r["line_no"]): r
        for r in landing.load_feed(lines, feed).collect()
    }
    table = pq.read_table(f"{data_dir}/landing_lines.parquet").to_pylist()
    expected = [r for r in table if r["feed"] == feed and r["line_no"] != 1]
    assert len(got) == len(expected)
    columns = FEEDS[feed].columns
    for r in expected:
        values, issues = reference_load(bytes(r["line"]), feed)
        row = got[(r["file_name"], r["line_no"])]
        assert [row[c] for c in columns] == values, (r["line"], row)
        assert list(row["issues"]) == issues, (r["line"], row)


def _lines(spark, feed, raw_lines):
    rows = [(feed, "f.csv", None, 1, b"header")] + [
        (feed, "f.csv", None, i + 2, line) for i, line in enumerate(raw_lines)
    ]
    return spark.createDataFrame(rows, LANDING_LINES)


def test_loan_line_repairs(spark):
    # Made-up delivery lines exercising each repair rule.
    raw = [
        b"G1;10;05/03/2021;100.005;;1.5",
        b"a\\;b;11;05/03/2021;1;\\N;\\N",
        b"G1;12;05/03/2021",
        b"G1;13;05/03/2021;1;;0;extra",
        b"G1;N/D;05/03/2021 and a long tail;x;;",
        b"\\N;14;\\N;\\N;;0\r",
        b"",
        b"G1;15;05/03/2021;1;;2\\\\",
    ]
    rows = landing.load_loan_file(_lines(spark, "loans", raw)).orderBy("line_no").collect()
    assert rows[0]["amount"] == Decimal("100.01") and rows[0]["writeoff_amount"] == Decimal("1.50")
    assert rows[0]["writeoff_raw"] == "" and list(rows[0]["issues"]) == []
    assert rows[1]["group_code"] == "a;b" and rows[1]["writeoff_raw"] is None and rows[1]["writeoff_amount"] is None
    assert list(rows[2]["issues"]) == ["missing_field", "null_in_required"]
    assert rows[2]["amount"] == Decimal("0.00") and rows[2]["writeoff_amount"] is None
    assert list(rows[3]["issues"]) == ["extra_field"]
    assert rows[4]["person_id"] == 0 and rows[4]["opened_raw"] == "05/03/2021 "
    assert list(rows[4]["issues"]) == ["bad_number", "truncated"]
    assert rows[5]["group_code"] == "" and rows[5]["opened_raw"] == "" and rows[5]["amount"] == Decimal("0.00")
    assert list(rows[5]["issues"]) == ["null_in_required"]
    assert rows[6]["group_code"] == "" and "missing_field" in rows[6]["issues"]
    assert rows[7]["writeoff_amount"] == Decimal("0.00") and "bad_number" in rows[7]["issues"]


def test_client_lines_decode_windows_1252(spark):
    # Made-up register lines: accents in Windows-1252, an escaped comma and a bad ID.
    raw = [b"1,Jos\xe9,\\N,Pe\xf1a,\\N,LEON\\, GTO.\r", b"x1,A,B,C,D,E", b",A,B,C,D,E"]
    rows = landing.load_client_file(_lines(spark, "clients", raw)).orderBy("line_no").collect()
    assert rows[0]["first_name"] == "José" and rows[0]["paternal_surname"] == "Peña"
    assert rows[0]["city"] == "LEON, GTO." and rows[0]["middle_name"] is None
    assert rows[1]["client_id"] == 0 and list(rows[1]["issues"]) == ["bad_number"]
    assert rows[2]["client_id"] == 0


def test_load_audit_counts_files(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.01", "landing_lines")
    audit = {r["file_name"]: r for r in landing.load_audit(lines).collect()}
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {r["file_name"]: r["n"] for r in per_file} == {k: v["n_lines"] for k, v in audit.items()}
    for r in audit.values():
        assert r["n_rows"] == r["n_lines"] - 1
        assert 0 <= r["n_repaired"] <= r["n_rows"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_audit_agrees_with_the_loaders(spark, data_root, folder):
    lines = read_table(spark, f"{data_root}/{folder}", "landing_lines")
    repaired = {}
    for feed in FEEDS:
        for r in landing.load_feed(lines, feed).select("file_name", "issues").collect():
            repaired.setdefault(r["file_name"], [0, 0])
            repaired[r["file_name"]][0] += 1
            repaired[r["file_name"]][1] += 1 if len(r["issues"]) else 0
    audit = {r["file_name"]: (r["n_rows"], r["n_repaired"]) for r in landing.load_audit(lines).collect()}
    assert {k: tuple(v) for k, v in repaired.items()} == {k: v for k, v in audit.items() if v[0] > 0}


_DMY = re.compile(r"^ *(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}$)")


def _plain_dmy(text):
    """Day/month/year at the start of the text, as the date parser reads it."""
    if text is None:
        return None
    m = _DMY.match(text)
    if not m:
        return None
    day, month, year = int(m.group(1)), int(m.group(2)), m.group(3)
    y = int(year)
    if len(year) == 2:
        y = 2000 + y if y < 70 else 1900 + y
    try:
        return dt.date(y, month, day)
    except ValueError:
        return None


def _plain_late_deliveries(rows, late_after_days=7):
    out = {}
    for r in rows:
        if r["feed"] != "loans":
            continue
        m = re.search(r"(\d{8})\.[^./]*$", r["file_name"])
        try:
            day = dt.datetime.strptime(m.group(1), "%Y%m%d").date() if m else None
        except ValueError:
            day = None
        counts = out.setdefault(r["file_name"], {"business_day": day, "n_rows": 0, "n_undated": 0,
                                                 "n_late": 0, "n_ahead": 0, "max_late_days": None})
        if r["line_no"] == 1:
            continue
        counts["n_rows"] += 1
        values, _ = reference_load(bytes(r["line"]), "loans")
        opened = _plain_dmy(values[FEEDS["loans"].columns.index("opened_raw")])
        lag = (day - opened).days if (day is not None and opened is not None) else None
        if lag is None:
            counts["n_undated"] += 1
        elif lag >= late_after_days:
            counts["n_late"] += 1
            counts["max_late_days"] = max(lag, counts["max_late_days"] or lag)
        elif lag < 0:
            counts["n_ahead"] += 1
    return out


def _late_rows(df):
    keep = ["business_day", "n_rows", "n_undated", "n_late", "n_ahead", "max_late_days"]
    return {r["file_name"]: {k: r[k] for k in keep} for r in df.collect()}


def test_late_deliveries_on_made_up_files(spark):
    # Made-up loan files: a week-long window, late and future-dated lines,
    # undated lines, a header-only file and a name without a business day.
    def line(name, no, opened):
        return ("loans", name, None, no, f"G0001;1;{opened};10.00;;0".encode())

    a = "drawdowns_0000001_20240310.csv"
    rows = [
        ("loans", a, None, 1, b"header"),
        line(a, 2, "10/03/2024"),
        line(a, 3, "4/3/2024"),
        line(a, 4, "03/03/2024"),
        line(a, 5, "09/02/24"),
        line(a, 6, "11/03/2024"),
        line(a, 7, "sin fecha"),
        line(a, 8, "31/02/2024"),
        ("loans", a, None, 9, b""),
        ("loans", "drawdowns_0000002_20240311.csv", None, 1, b"header"),
        ("loans", "drawdowns_extra.csv", None, 1, b"header"),
        line("drawdowns_extra.csv", 2, "01/01/2024"),
        ("clients", "register_0000001_20240310.csv", None, 1, b"header"),
        ("clients", "register_0000001_20240310.csv", None, 2, b"1,Jos\xe9,\\N,Pe\xf1a,\\N,LEON"),
    ]
    got = _late_rows(landing.late_deliveries(spark.createDataFrame(rows, LANDING_LINES)))
    assert got == {
        a: {"business_day": dt.date(2024, 3, 10), "n_rows": 8, "n_undated": 3, "n_late": 2,
            "n_ahead": 1, "max_late_days": 30},
        "drawdowns_0000002_20240311.csv": {"business_day": dt.date(2024, 3, 11), "n_rows": 0,
                                           "n_undated": 0, "n_late": 0, "n_ahead": 0, "max_late_days": None},
        "drawdowns_extra.csv": {"business_day": None, "n_rows": 1, "n_undated": 1, "n_late": 0,
                                "n_ahead": 0, "max_late_days": None},
    }
    pct = {r["file_name"]: r["late_pct"] for r in landing.late_deliveries(spark.createDataFrame(rows, LANDING_LINES)).collect()}
    assert pct[a] == Decimal("25.000000") and pct["drawdowns_0000002_20240311.csv"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_deliveries_matches_a_plain_reading(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    lines = read_table(spark, data_dir, "landing_lines")
    expected = _plain_late_deliveries(pq.read_table(f"{data_dir}/landing_lines.parquet").to_pylist())
    assert _late_rows(landing.late_deliveries(lines)) == expected


def test_filtering_loaded_rows_never_decodes_other_feeds_strictly(spark):
    # Made-up lines: a Windows-1252 register line next to a loan file; a filter
    # on a parsed loan field must not fail on the register line's bytes.
    rows = [
        ("clients", "register.csv", None, 2, b"1,Jos\xe9,\\N,Pe\xf1a,\\N,LEON"),
        ("loans", "drawdowns.csv", None, 2, b"G1;7;05/03/2021;1;;0"),
        ("loans", "drawdowns.csv", None, 3, b"G\xe9;8;05/03/2021;1;;0"),
    ]
    loaded = landing.load_loan_file(spark.createDataFrame(rows, LANDING_LINES))
    got = loaded.where(F.col("person_id") > 0).orderBy("line_no").select("group_code", "person_id").collect()
    assert [tuple(r) for r in got] == [("G1", 7), ("G�", 8)]


@pytest.mark.parametrize("feed, separator, place", [("loans", ";", 0), ("clients", ",", 1), ("companies", ";", 2), ("issuers", ";", 1)])
def test_fields_of_any_length_are_cut_not_fatal(spark, feed, separator, place):
    # Made-up lines: a field of a million characters, and one of 100,000 escaped backslashes.
    fields = ["1"] * 6
    for long in ("x" * 1_000_000, "\\\\" * 100_000):
        fields[place] = long
        row = landing.load_feed(_lines(spark, feed, [separator.join(fields).encode()]), feed).first()
        assert "truncated" in " ".join(row.issues)


def test_number_followed_by_a_second_carriage_return_is_bad(spark):
    # Made-up drawdown line with a doubled carriage return after the last number.
    row = landing.load_feed(_lines(spark, "loans", [b"G0001;1;01/02/2021;10.00;;12\r\r"]), "loans").first()
    assert row.writeoff_amount == 0 and "bad_number" in " ".join(row.issues)
