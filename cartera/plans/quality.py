"""Data-quality checks on the loaded tables.

They expose the problems that silently distort the reports: values that break
the declared schema, drawdowns pointing at nobody, person IDs on several
register rows, and namesake companies.  Each check is one scan of its table
with built-in aggregates (and a pre-aggregated anti-join for references).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartera.functions.dates import parse_dmy
from cartera.functions.money import SUM_TYPE
from cartera.functions.predicates import NO_WRITEOFF_DATE, written_off_by_amount
from cartera.functions.text import fold
from cartera.plans import duck
from cartera.sources.schemas import TABLES

PERSON_COLUMNS = ["client_id", "first_name", "middle_name", "paternal_surname", "maternal_surname", "city"]


def schema_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking the declared schema, per table, column and rule (``null``, ``too_long``).

    ``tables`` maps declared table names (``loans``, ``persons``, ``companies``,
    ``issuers``) to their DataFrames.  One aggregation per table counts every
    rule at once; the counts are then unpivoted and zero counts dropped.
    """
    parts = []
    for name, df in tables.items():
        spec = TABLES[name]
        checks = []
        for field in spec.fields:
            if field.required:
                checks.append((field.name, "null", F.col(field.name).isNull()))
            if field.length is not None and isinstance(field.dtype, T.StringType):
                checks.append((field.name, "too_long", F.length(field.name) > field.length))
        if not checks:
            continue
        counts = df.agg(*[F.count_if(cond).alias(f"{col}|{rule}") for col, rule, cond in checks])
        long = counts.unpivot([], [f"{col}|{rule}" for col, rule, _ in checks], "check", "n_rows")
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                F.split("check", r"\|").getItem(0).alias("column_name"),
                F.split("check", r"\|").getItem(1).alias("rule"),
                F.col("n_rows").cast("long").alias("n_rows"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.where(F.col("n_rows") > 0)


def table_key_counts(loans: DataFrame, persons: DataFrame, companies: DataFrame) -> DataFrame:
    """Non-NULL key values in the drawdown, person and company tables."""
    parts = [
        loans.agg(F.lit("loans").alias("table_name"), F.count("person_id").alias("n_keys")),
        persons.agg(F.lit("persons").alias("table_name"), F.count("client_id").alias("n_keys")),
        companies.agg(F.lit("companies").alias("table_name"), F.count("group_code").alias("n_keys")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_loans(loans: DataFrame, persons: DataFrame, companies: DataFrame) -> DataFrame:
    """Drawdowns referencing no registered person, and drawdowns with no known company.

    Drawdowns are first reduced to one row per person ID and per raw company
    code; only those summaries take part in the anti-joins.
    """
    by_person = loans.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a"))
    ids = persons.select(F.col("client_id").cast("long").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    no_client = by_person.join(ids, by_person["person_id"] == ids["_id"], "left_anti")
    by_code = loans.groupBy("group_code").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a"))
    codes = companies.select(fold("group_code").alias("_g")).where(F.col("_g").isNotNull()).distinct()
    no_company = by_code.join(codes, fold(by_code["group_code"]) == codes["_g"], "left_anti")

    def total(df: DataFrame, kind: str) -> DataFrame:
        return df.agg(
            F.lit(kind).alias("kind"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_loans"),
            F.coalesce(F.sum("a"), F.lit(0)).cast(SUM_TYPE).alias("total_amount"),
        )

    return total(no_client, "no_client").unionByName(total(no_company, "no_company"))


def duplicate_client_ids(persons: DataFrame) -> DataFrame:
    """Person IDs on two or more register rows, with how many distinct versions they have.

    Versions compare every column exactly (NULL equals NULL), which grouping
    by all columns does; the second aggregation then counts versions per ID.
    """
    versions = persons.where(F.col("client_id").isNotNull()).groupBy(*PERSON_COLUMNS).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = versions.groupBy("client_id").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_id.where(F.col("n_rows") >= 2)


def drawdowns_after_writeoff(loans: DataFrame) -> DataFrame:
    """Drawdowns opened after the day on which their borrower's first write-off was booked.

    The few borrowers with a dated write-off are found first, one row each, so the drawdowns of a borrower
    are never gathered; adaptive execution splits a borrower with very many of them.
    """
    closed = F.nullif(parse_dmy("writeoff_raw"), F.lit(NO_WRITEOFF_DATE))
    since = loans.where(written_off_by_amount()).groupBy(F.col("person_id").alias("_blocked")).agg(F.min(closed).alias("blocked_since"))
    opened = loans.select("*", parse_dmy("opened_raw").alias("opened_date"))
    joined = opened.join(since.where("blocked_since is not null"), F.col("person_id") == F.col("_blocked"))
    return joined.where("opened_date > blocked_since").select(*loans.columns, "opened_date", "blocked_since")


TABLE_KEY_COUNTS_SQL = """
SELECT 'loans' AS table_name, CAST(count(person_id) AS BIGINT) AS n_keys FROM loans
UNION ALL SELECT 'persons', CAST(count(client_id) AS BIGINT) FROM persons
UNION ALL SELECT 'companies', CAST(count(group_code) AS BIGINT) FROM companies
"""

ORPHAN_LOANS_SQL = """
SELECT 'no_client' AS kind, CAST(count(*) AS BIGINT) AS n_loans,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2)) AS total_amount
FROM loans l WHERE NOT EXISTS (SELECT 1 FROM persons p WHERE p.client_id = l.person_id)
UNION ALL
SELECT 'no_company', CAST(count(*) AS BIGINT), CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2))
FROM loans l WHERE NOT EXISTS (
  SELECT 1 FROM companies c WHERE strip_accents(lower(c.group_code)) = strip_accents(lower(l.group_code)))
"""

DUPLICATE_CLIENT_IDS_SQL = """
SELECT client_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions FROM (
  SELECT client_id, first_name, middle_name, paternal_surname, maternal_surname, city, count(*) AS n
  FROM persons WHERE client_id IS NOT NULL
  GROUP BY ALL
) GROUP BY client_id HAVING sum(n) >= 2
"""


def _schema_violations_sql() -> str:
    parts = []
    for name, spec in TABLES.items():
        for field in spec.fields:
            if field.required:
                parts.append(
                    f"SELECT '{name}' AS table_name, '{field.name}' AS column_name, 'null' AS rule, "
                    f"CAST(count(*) AS BIGINT) AS n_rows FROM {name} WHERE {field.name} IS NULL"
                )
            if field.length is not None and isinstance(field.dtype, T.StringType):
                parts.append(
                    f"SELECT '{name}', '{field.name}', 'too_long', CAST(count(*) AS BIGINT) FROM {name} "
                    f"WHERE length({field.name}) > {field.length}"
                )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE n_rows > 0"


SCHEMA_VIOLATIONS_SQL = _schema_violations_sql()

DRAWDOWNS_AFTER_WRITEOFF_SQL = f"""
WITH since AS (
  SELECT person_id, min(nullif({duck.dmy('writeoff_raw')}, DATE '2000-01-01')) AS blocked_since
  FROM loans WHERE writeoff_amount > 0 GROUP BY person_id
)
SELECT group_code, person_id, opened_raw, amount, writeoff_raw, writeoff_amount, {duck.dmy('opened_raw')} AS opened_date, blocked_since
FROM loans JOIN since USING (person_id) WHERE {duck.dmy('opened_raw')} > blocked_since
"""
