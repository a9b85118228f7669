"""Declared schemas of the four portfolio tables and of the landing lines.

Each table is declared once, with the Spark type of every column, the
declared text length and whether the column is required.  Loaders bind
delimited fields to these declarations by position, and the schema check
validates loaded tables against them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

AMOUNT = T.DecimalType(15, 2)


@dataclass(frozen=True)
class Field:
    """One declared column: type, maximum text length and whether it is required."""

    name: str
    dtype: T.DataType
    length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A declared table and the format of the files that deliver it."""

    name: str
    fields: tuple[Field, ...]
    separator: str
    charset: str

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.dtype, True) for f in self.fields])


LOANS = TableSpec(
    "loans",
    (
        Field("group_code", T.StringType(), 255, True),
        Field("person_id", T.LongType(), None, True),
        Field("opened_raw", T.StringType(), 11, True),
        Field("amount", AMOUNT, None, True),
        Field("writeoff_raw", T.StringType(), 11),
        Field("writeoff_amount", AMOUNT),
    ),
    separator=";",
    charset="UTF-8",
)

PERSONS = TableSpec(
    "persons",
    (
        Field("client_id", T.IntegerType()),
        Field("first_name", T.StringType(), 255, True),
        Field("middle_name", T.StringType(), 255),
        Field("paternal_surname", T.StringType(), 255, True),
        Field("maternal_surname", T.StringType(), 255),
        Field("city", T.StringType(), 100, True),
    ),
    separator=",",
    charset="windows-1252",
)

COMPANIES = TableSpec(
    "companies",
    (
        Field("group_code", T.StringType(), 10),
        Field("company_status", T.StringType(), 20),
        Field("company_name", T.StringType(), 100),
        Field("tax_id_raw", T.StringType(), 20),
    ),
    separator=";",
    charset="windows-1252",
)

ISSUERS = TableSpec(
    "issuers",
    (
        Field("entity", T.StringType(), 255),
        Field("legal_name", T.StringType(), 255),
        Field("rating_sp", T.StringType(), 255),
        Field("rating_md", T.StringType(), 255),
        Field("rating_ft", T.StringType(), 255),
        Field("rating_hr", T.StringType(), 255),
    ),
    separator=";",
    charset="windows-1252",
)

TABLES = {spec.name: spec for spec in (LOANS, PERSONS, COMPANIES, ISSUERS)}

# Which declared table each delivered feed loads.
FEEDS = {"loans": LOANS, "clients": PERSONS, "companies": COMPANIES, "issuers": ISSUERS}

LANDING_LINES = T.StructType(
    [
        T.StructField("feed", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.BinaryType(), True),
    ]
)

# Entity type given to every issuer; no classification rule exists yet.
DEFAULT_ENTITY_TYPE = "Otro"
