"""The per-surname summary and its CSV export.

For each paternal surname (folded): how many register rows carry it, how
many of those rows have a drawdown, and a 0/1 flag.  The export holds the
first three columns under a Spanish header, every field quoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.operators.grouping import sum_by_folded
from cartera.plans import duck
from cartera.sources.sinks import export_csv

# Header line of the surname export file.
EXPORT_HEADER = ["Apellido_Paterno", "Cantidad_personas", "Pers c/disp"]


def surname_summary(persons: DataFrame, loans: DataFrame) -> DataFrame:
    """Per folded paternal surname: rows, a has-loans flag and rows with a loan."""
    borrowers = loans.select("person_id").distinct()
    p = persons.withColumn("_pid", F.col("client_id").cast("long"))
    flagged = p.join(borrowers, p["_pid"] == borrowers["person_id"], "left").select(
        "paternal_surname", F.col("person_id").isNotNull().alias("has_loan")
    )
    grouped = sum_by_folded(
        flagged,
        ["paternal_surname"],
        {"n_clients": F.count(F.lit(1)), "n_with_loans": F.count_if("has_loan")},
    )
    return grouped.select(
        "paternal_surname",
        "n_clients",
        (F.col("n_with_loans") > 0).cast("int").alias("has_loans"),
        "n_with_loans",
    )


def export_surname_summary(summary: DataFrame, path: str) -> None:
    """Write the export file: surname, row count and flag, with the Spanish header."""
    export_csv(
        summary.select(
            F.col("paternal_surname").cast("string"),
            F.col("n_clients").cast("string"),
            F.col("has_loans").cast("string"),
        ),
        path,
        header=EXPORT_HEADER,
    )


SURNAME_EXPORT_SQL = f"""
WITH b AS (SELECT DISTINCT person_id FROM loans),
f AS (SELECT p.paternal_surname, b.person_id IS NOT NULL AS has FROM persons p LEFT JOIN b ON b.person_id = p.client_id)
SELECT min(paternal_surname) AS paternal_surname, CAST(count(*) AS BIGINT) AS n_clients,
       CAST(max(CASE WHEN has THEN 1 ELSE 0 END) AS INTEGER) AS has_loans,
       CAST(count(*) FILTER (WHERE has) AS BIGINT) AS n_with_loans
FROM f GROUP BY {duck.fold('paternal_surname')}
"""
