"""Writing tables and reports.

* :func:`publish_table` writes a complete new copy of a table.  It never
  replaces or deletes existing data: publishing to a folder that already
  exists fails, so a rerun -- also after a stop partway -- publishes into a
  new folder and no copy ever holds doubled rows.  Retire old copies with the
  storage's own lifecycle rules.
* :func:`list_copy` names a complete copy in a list beside the copies, and
  :func:`newest_copy` finds the newest one listed.  A copy is listed last, so a
  run that stops partway leaves readers on the copy before it.
* :func:`export_csv` writes a report as a valid, fully quoted CSV file with a
  header and refuses to overwrite an existing export.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a complete Parquet table at the new folder ``path``."""
    df.write.mode("errorifexists").parquet(path)


def list_copy(spark: SparkSession, target: str, version: int, path: str) -> None:
    """List the complete copy at ``path`` under ``target``; readers take the highest ``version``."""
    row = spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(path).alias("path"))
    row.write.mode("append").parquet(f"{target}/_copies")


def newest_copy(spark: SparkSession, target: str, before: int | None = None) -> str | None:
    """The newest copy listed under ``target`` (of those with a version below ``before``), or None."""
    try:
        copies = spark.read.schema("version long, path string").parquet(f"{target}/_copies")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        copies = copies.where(F.col("version") < before)
    newest = copies.agg(F.max(F.struct("version", "path")).alias("copy")).first()["copy"]
    return newest["path"] if newest else None


def export_csv(df: DataFrame, path: str, header: list[str] | None = None, single_file: bool = True) -> None:
    """Export ``df`` as CSV: header line, every field quoted, inner quotes doubled, LF endings.

    ``header`` renames the columns for the header line.  ``single_file`` writes
    one part file so the export has exactly one header line; use it for
    report-sized results.  An existing export is never overwritten.
    """
    out = df.toDF(*header) if header else df
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("error")
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .csv(path)
    )


def export_unescaped(df: DataFrame, path: str, header: list[str] | None = None) -> None:
    """Export in the legacy server form: every field in double quotes, inner quotes left as they are.

    NULL is written as the bare word ``NULL``; lines end with LF.  This form is
    not valid CSV when a field holds a quote; use :func:`export_csv` unless a
    consumer needs the legacy layout.  One part file; the header comes first.
    """
    names = header or df.columns
    fields = [
        F.when(F.col(c).isNull(), F.lit("NULL")).otherwise(F.concat(F.lit('"'), F.col(c).cast("string"), F.lit('"')))
        for c in df.columns
    ]
    head = df.sparkSession.range(1).select(
        F.concat_ws(",", *[F.lit(f'"{n}"') for n in names]).alias("value"), F.lit(0).alias("_order")
    )
    body = df.select(F.concat_ws(",", *fields).alias("value"), F.lit(1).alias("_order"))
    lines = head.unionByName(body).orderBy("_order").coalesce(1).select("value")
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)
