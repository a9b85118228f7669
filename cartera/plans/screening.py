"""Find new clients who may be blocked borrowers under another ID.

Two names that differ by one letter have an equal text once that letter is left out of one or both.  So
every name is filed under itself and under each form with one letter less, and only names that share
such a form are compared.  Names are compared once, however many people bear them, and people are then
counted by name and city; nothing pairs the bearers of a common name with each other.

A name has some thirty forms, which Spark's size estimates don't foresee: it would take a long list of
forms for a small table and send it through the driver to every executor.  So joins of names and people
are marked to be shuffled, and no process ever holds one of their sides whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.functions.predicates import written_off_by_amount
from cartera.functions.text import fold
from cartera.sources.workspace import shared_dir

NAME_COLUMNS = ["first_name", "middle_name", "paternal_surname", "maternal_surname"]


def letters(text: Column) -> Column:
    """Text without case, accents and all that is no letter from a to z; empty for NULL."""
    return F.regexp_replace(F.coalesce(fold(text), F.lit("")), "[^a-z]", "")


def shorter_forms(name: str) -> Column:
    """Hashes of a name and of all its forms with one letter less."""
    places = F.sequence(F.lit(1), F.length(name))
    cut = F.transform(places, lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.array_distinct(F.transform(F.array_append(cut, F.col(name)), lambda form: F.xxhash64(form)))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs ``name``, ``other`` of distinct names of both sides (column ``name``) that differ by one letter at most."""
    filed = lambda rows, name: rows.select(F.col("name").alias(name)).where(F.length(name) > 0).distinct().select(name, F.explode(shorter_forms(name)).alias("form"))
    pairs = filed(left, "name").join(filed(right, "other").hint("merge"), "form").where(F.levenshtein("name", "other", 1) >= 0)
    return pairs.select("name", "other").distinct()


def client_screening(clients: DataFrame, persons: DataFrame, loans: DataFrame) -> DataFrame:
    """New ``clients`` (rows of delivered files) whose name is that of a blocked borrower, but for one letter.

    ``n_matches`` counts the blocked IDs other than the client's own, ``n_same_city`` those of them in the
    client's city.  Clients without a match are left out.
    """
    shared_dir(clients.sparkSession)
    name, city = letters(F.concat_ws("", *NAME_COLUMNS)), letters(F.col("city"))
    # Clients and matches are read several times below; lines are parsed and names compared once.
    new = clients.select("file_name", "line_no", "client_id", name.alias("name"), city.alias("city")).checkpoint()
    lost = loans.where(written_off_by_amount()).select(F.col("person_id").alias("client_id")).distinct()
    blocked = persons.withColumn("client_id", F.col("client_id").cast("long")).join(lost.hint("merge"), "client_id", "left_semi")
    blocked = blocked.select(F.col("client_id").alias("id"), name.alias("other"), city.alias("city")).distinct().checkpoint()
    pairs = similar_names(new, blocked.withColumnRenamed("other", "name"))
    matches = pairs.join(blocked.hint("merge"), "other").select("name", "id", "city").distinct().checkpoint()
    # All IDs of a name, and of a name and city, less the client's own if it is among them.
    by_name = matches.select("name", "id").distinct()
    by_city = matches.groupBy("name", "city").agg(F.count("*").alias("n_city"))
    own_name = by_name.select("name", F.col("id").alias("client_id"), F.lit(1).alias("own"))
    own_city = matches.select("name", "city", F.col("id").alias("client_id"), F.lit(1).alias("own_city"))
    counted = (
        new.join(by_name.groupBy("name").agg(F.count("*").alias("n")).hint("merge"), "name")
        .join(own_name.hint("merge"), ["name", "client_id"], "left")
        .join(by_city.hint("merge"), ["name", "city"], "left")
        .join(own_city.hint("merge"), ["name", "city", "client_id"], "left")
    )
    less = lambda n, own: F.coalesce(n, F.lit(0)) - F.coalesce(own, F.lit(0))
    return counted.select(
        "file_name", "line_no", F.col("client_id").cast("int").alias("client_id"),
        less("n", "own").alias("n_matches"), less("n_city", "own_city").alias("n_same_city"),
    ).where("n_matches > 0")
