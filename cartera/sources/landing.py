"""Lenient loading of delivered delimited files.

Files arrive as landing lines: one row per physical line with the raw bytes.
A loader turns the lines of one feed into typed rows of the declared table
(:mod:`cartera.sources.schemas`), binding fields by position:

* line 1 of every file is a header and is skipped;
* bytes are decoded with the feed's charset; one trailing CR is removed;
* fields split on the separator unless it is escaped with a backslash, two
  backslashes give one, and a field that is exactly ``\\N`` is NULL (empty
  text stays empty; quote characters are ordinary data);
* a short line gets NULL fields (``missing_field``), extra fields are dropped
  (``extra_field``), text over its declared length is cut (``truncated``),
  a number that does not parse becomes 0 (``bad_number``) and NULL in a
  required column becomes empty text or 0 (``null_in_required``).

No row is ever rejected: every repair is listed in the sorted ``issues``
array of its row.  Parsing is a single projection of built-in expressions
(regular expressions, ``split`` and casts), so it runs inside whole-stage
codegen, partitions like the input and never shuffles.  The same projection
works on a streaming DataFrame, which is how the file streams reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartera.functions.dates import parse_dmy
from cartera.functions.encoding import decode_bytes
from cartera.functions.money import percent
from cartera.sources.schemas import DEFAULT_ENTITY_TYPE, FEEDS, ISSUERS, Field, TableSpec

NULL_MARKER = "\\N"

# A decimal number: optional sign, digits and an optional fraction, with spaces around.
DECIMAL_PATTERN = r"^ *[+-]?(\d++(\.\d*+)?|\.\d++) *\z"
# A whole number: optional sign and digits, with spaces around.
INTEGER_PATTERN = r"^ *[+-]?\d++ *\z"
# The business day in a delivered file's name: eight digits, yyyyMMdd, just before the extension.
FILE_DAY_PATTERN = r"(\d{8})\.[^./]*$"
# A drawdown dated this many days or more before its file's business day is a late delivery.
LATE_AFTER_DAYS = 7


def line_text(line: Column, charset: str) -> Column:
    """Decoded line text with one trailing carriage return removed."""
    return F.regexp_replace(decode_bytes(line, charset), "\r\\z", "")


def split_fields(text: Column, separator: str) -> Column:
    """Raw (still escaped) fields of a line, split on unescaped separators.

    A line ending in a lone backslash keeps it as a literal backslash.  A blank
    line is one empty field.
    """
    sep = "\\" + separator
    # Double a trailing unpaired backslash so it reads as an escaped backslash.
    closed = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*+)\\\z", r"$1\\\\")
    # Possessive, so that the matcher keeps no state per character and fields may be of any length.
    field = rf"([^\\{sep}]*+(?:\\[\s\S][^\\{sep}]*+)*+){sep}"
    return F.regexp_extract_all(F.concat(closed, F.lit(separator)), F.lit(field), 1)


def unescape(raw: Column, separator: str) -> Column:
    """Field value: NULL for ``\\N``, else escaped separators and backslashes resolved."""
    resolved = F.regexp_replace(raw, r"\\([\\" + "\\" + separator + r"])", "$1")
    return F.when(raw != F.lit(NULL_MARKER), resolved)


def _text_field(value: Column, field: Field, issues: list[tuple[str, Column]]) -> Column:
    if field.length is not None:
        issues.append(("truncated", F.length(value) > field.length))
        value = F.when(F.length(value) > field.length, F.substring(value, 1, field.length)).otherwise(value)
    if field.required:
        issues.append(("null_in_required", value.isNull()))
        value = F.coalesce(value, F.lit(""))
    return value


def _number_field(value: Column, field: Field, issues: list[Column]) -> Column:
    if isinstance(field.dtype, T.DecimalType):
        valid = value.rlike(DECIMAL_PATTERN)
        # Half-up rounding to the declared scale only depends on one more digit.
        keep = field.dtype.scale + 1
        cut = F.regexp_replace(F.trim(value), rf"(\.\d{{{keep}}})\d+", "$1")
        exact = cut.try_cast(T.DecimalType(38, keep))
        parsed = F.round(exact, field.dtype.scale).try_cast(field.dtype)
    else:
        pattern = DECIMAL_PATTERN if field.dtype == T.LongType() else INTEGER_PATTERN
        valid = value.rlike(pattern)
        cut = F.regexp_replace(F.trim(value), r"(\.\d)\d+", "$1")
        parsed = F.round(cut.try_cast(T.DecimalType(38, 1)), 0).try_cast(field.dtype)
    bad = value.isNotNull() & (~valid | parsed.isNull())
    issues.append(("bad_number", bad))
    zero = F.lit(0).cast(field.dtype)
    typed = F.when(value.isNull(), F.lit(None).cast(field.dtype)).when(bad, zero).otherwise(parsed)
    if field.required:
        issues.append(("null_in_required", typed.isNull()))
        typed = F.coalesce(typed, zero)
    return typed


def parse_lines(df: DataFrame, text: Column, spec: TableSpec, keep: list[str]) -> DataFrame:
    """Typed declared columns and the sorted ``issues`` list of every line of ``df``.

    Three projections: split the text once, resolve each field once, then
    type and check the fields.  Catalyst keeps them apart because the split is
    referenced many times, so every regular expression runs once per line.
    """
    n_fields = len(spec.fields)
    split = df.select(*keep, split_fields(text, spec.separator).alias("_raw"))
    values = split.select(
        *keep,
        F.size("_raw").alias("_n"),
        *[unescape(F.get(F.col("_raw"), i), spec.separator).alias(f"_v{i}") for i in range(n_fields)],
    )
    issues: list[tuple[str, Column]] = [
        ("missing_field", F.col("_n") < n_fields),
        ("extra_field", F.col("_n") > n_fields),
    ]
    columns = []
    for i, field in enumerate(spec.fields):
        value = F.col(f"_v{i}")
        if isinstance(field.dtype, T.StringType):
            typed = _text_field(value, field, issues)
        else:
            typed = _number_field(value, field, issues)
        columns.append(typed.cast(field.dtype).alias(field.name))
    return values.select(*keep, *columns, issue_list(issues).alias("issues"))


def issue_list(issues: list[tuple[str, Column]]) -> Column:
    """Sorted distinct names of the issues whose condition holds."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in issues]))))


def data_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed, header lines excluded."""
    return lines.where((F.col("feed") == feed) & (F.col("line_no") != 1))


def load_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Typed rows of one feed: ``file_name, line_no``, declared columns, ``issues``."""
    spec = FEEDS[feed]
    text = line_text(F.col("line"), spec.charset)
    out = parse_lines(data_lines(lines, feed), text, spec, ["file_name", "line_no"])
    if spec is ISSUERS:
        out = out.select(
            "file_name", "line_no", *spec.columns, F.lit(DEFAULT_ENTITY_TYPE).alias("entity_type"), "issues"
        )
    return out


def load_loan_file(lines: DataFrame) -> DataFrame:
    """Drawdown rows from delivered loan files (UTF-8, ``;``)."""
    return load_feed(lines, "loans")


def load_client_file(lines: DataFrame) -> DataFrame:
    """Person-register rows from delivered client files (Windows-1252, ``,``)."""
    return load_feed(lines, "clients")


def load_company_file(lines: DataFrame) -> DataFrame:
    """Company rows from the delivered company file (Windows-1252, ``;``)."""
    return load_feed(lines, "companies")


def load_issuer_file(lines: DataFrame) -> DataFrame:
    """Issuer rows with the default entity type (Windows-1252, ``;``)."""
    return load_feed(lines, "issuers")


def needs_repair(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Whether each line needed any repair, parsed with its own feed's declaration.

    One pass for all feeds: each stage chooses the feed's charset, separator
    and field rules with ``CASE`` on ``feed``, so only the matching branch is
    evaluated per line.  Only a boolean is built (no issue arrays), which
    keeps the projection small enough for whole-stage code generation.
    """
    feed = F.col("feed")
    specs = list(FEEDS.items())
    width = max(len(spec.fields) for _, spec in specs)

    def by_feed(make):
        expr = None
        for name, spec in specs:
            expr = F.when(feed == name, make(spec)) if expr is None else expr.when(feed == name, make(spec))
        return expr

    text = by_feed(lambda spec: line_text(F.col("line"), spec.charset))
    split = lines.select(*keep, "feed", by_feed(lambda spec: split_fields(text, spec.separator)).alias("_raw"))
    values = split.select(
        *keep,
        "feed",
        F.size("_raw").alias("_n"),
        *[
            by_feed(lambda spec, i=i: unescape(F.get(F.col("_raw"), i), spec.separator)).alias(f"_v{i}")
            for i in range(width)
        ],
    )

    def any_issue(spec: TableSpec) -> Column:
        issues: list[tuple[str, Column]] = [
            ("missing_field", F.col("_n") < len(spec.fields)),
            ("extra_field", F.col("_n") > len(spec.fields)),
        ]
        for i, field in enumerate(spec.fields):
            if isinstance(field.dtype, T.StringType):
                _text_field(F.col(f"_v{i}"), field, issues)
            else:
                _number_field(F.col(f"_v{i}"), field, issues)
        result = None
        for _, cond in issues:
            c = F.coalesce(cond, F.lit(False))
            result = c if result is None else (result | c)
        return result

    return values.select(*keep, F.coalesce(by_feed(any_issue), F.lit(False)).alias("repaired"))


def load_audit(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, loaded rows, rows needing repair and CRLF lines.

    One scan and one aggregation: every line is parsed with its own feed's
    declaration (see :func:`needs_repair`) and counted per file.
    """
    keep = ["file_name", "feed", "received_at", "line_no", "_crlf"]
    marked = lines.withColumn("_crlf", F.decode(F.col("line"), "ISO-8859-1").endswith("\r"))
    parsed = needs_repair(marked, keep)
    is_row = F.col("line_no") != 1
    # feed and received_at are equal on every line of a file, so grouping by
    # them too keeps the aggregation a hash aggregation.
    return parsed.groupBy("file_name", "feed", "received_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_row).alias("n_rows"),
        F.count_if(is_row & F.col("repaired")).alias("n_repaired"),
        F.count_if("_crlf").alias("n_crlf"),
    ).select("feed", "file_name", "received_at", "n_lines", "n_rows", "n_repaired", "n_crlf")


def file_day(name: Column) -> Column:
    """The business day a delivered file covers, from its name; NULL when the name has none."""
    digits = F.regexp_extract(name, FILE_DAY_PATTERN, 1)
    return F.when(F.length(digits) == 8, F.try_to_date(digits, "yyyyMMdd"))


def late_deliveries(lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per delivered loan file: drawdown lines dated well before the file's business day.

    Each data line is read with the loan declaration, its drawdown date is
    parsed as day/month/year and compared with the business day in the file
    name.  A line is late when it is dated ``late_after_days`` or more days
    before that day, and ahead when it is dated after it; lines whose date
    does not parse are undated.  Header lines are counted apart, so a file
    holding only its header still appears.  One scan and one hash aggregation
    per file; the counts are algebraic, so partial aggregation runs before the
    shuffle and a file holding most lines costs no more than its line count.
    """
    spec = FEEDS["loans"]
    loan_lines = lines.where(F.col("feed") == "loans")
    parsed = parse_lines(loan_lines, line_text(F.col("line"), spec.charset), spec, ["file_name", "line_no"])
    is_row = F.col("line_no") != 1
    dated = parsed.select(
        "file_name",
        is_row.alias("_row"),
        F.when(is_row, F.datediff(file_day(F.col("file_name")), parse_dmy("opened_raw"))).alias("_lag"),
    )
    late = F.col("_lag") >= late_after_days
    counts = dated.groupBy("file_name").agg(
        F.count_if("_row").alias("n_rows"),
        F.count_if(F.col("_row") & F.col("_lag").isNull()).alias("n_undated"),
        F.count_if(late).alias("n_late"),
        F.count_if(F.col("_lag") < 0).alias("n_ahead"),
        F.max(F.when(late, F.col("_lag"))).alias("max_late_days"),
    )
    return counts.select(
        "file_name",
        file_day(F.col("file_name")).alias("business_day"),
        "n_rows",
        "n_undated",
        "n_late",
        "n_ahead",
        "max_late_days",
        percent(F.col("n_late"), F.col("n_rows")).alias("late_pct"),
    )
