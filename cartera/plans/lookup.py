"""Person-register searches and lookup layouts.

Searches compare folded text (case and accents ignored, spaces kept).  The
ten standing searches run as **one** scan: each row gets the list of searches
it matches and is exploded once per match, instead of ten scans unioned.

For interactive lookups the register can be stored with its folded search
keys (:func:`store_lookup_layout`): range-partitioned and sorted by folded
paternal surname, first name and city, with Parquet bloom filters on the
keys.  An equality or prefix filter on a stored key is pushed into the scan,
where row-group statistics and bloom filters skip most of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.functions.text import fold, fold_text

PERSON_COLUMNS = ["client_id", "first_name", "middle_name", "paternal_surname", "maternal_surname", "city"]

# Stored folded keys: key column -> the text column it folds.
LOOKUP_KEYS = {"paternal_key": "paternal_surname", "first_key": "first_name", "city_key": "city"}

# The ten standing searches: tag -> list of (column, test, value), all of which must hold.
SEARCHES = {
    "L1": [("city", "prefix", "LEON")],
    "L2": [("paternal_surname", "equals", "Lopez")],
    "L3": [("paternal_surname", "equals", "DE MARIA Y CAMPOS")],
    "L4": [("first_name", "contains", "JUAN")],
    "L5": [("first_name", "equals", "JUAN")],
    "L6": [("first_name", "equals", "MARIBEL"), ("paternal_surname", "equals", "PEREZ")],
    "L7": [("paternal_surname", "equals", "RAMIREZ"), ("maternal_surname", "equals", "GONZALEZ")],
    "L8": [("city", "equals", "LEON")],
    "L9": [("city", "contains", "LEON")],
    "L10": [("paternal_surname", "equals", "JUAREZ"), ("city", "equals", "PUEBLA")],
}


def _folded(df: DataFrame, column: str) -> Column:
    """The folded column, read from a stored key when the table has one."""
    for key, source in LOOKUP_KEYS.items():
        if source == column and key in df.columns:
            return F.col(key)
    return fold(column)


def search_predicate(df: DataFrame, terms) -> Column:
    """All ``(column, test, value)`` terms hold; tests are equals, prefix and contains."""
    result = None
    for column, test, value in terms:
        c = _folded(df, column)
        v = fold_text(value)
        if test == "equals":
            p = c == F.lit(v)
        elif test == "prefix":
            p = c.startswith(v)
        elif test == "contains":
            p = c.contains(v)
        else:
            raise ValueError(f"unknown search test {test!r}")
        result = p if result is None else (result & p)
    # Left as is (NULL when a column is NULL) so the filter stays pushable into the scan.
    return result


def find_clients(persons: DataFrame, equals=None, prefix=None, contains=None) -> DataFrame:
    """Persons rows matching every given folded test, e.g. ``equals={'city': 'León'}``."""
    terms = [(c, "equals", v) for c, v in (equals or {}).items()]
    terms += [(c, "prefix", v) for c, v in (prefix or {}).items()]
    terms += [(c, "contains", v) for c, v in (contains or {}).items()]
    return persons.where(search_predicate(persons, terms))


def client_lookup(persons: DataFrame, searches=None) -> DataFrame:
    """All standing searches in one scan, one row per search and matching row."""
    searches = searches or SEARCHES
    tags = F.array_compact(
        F.array(*[F.when(search_predicate(persons, terms), F.lit(tag)) for tag, terms in searches.items()])
    )
    return persons.select(F.explode(tags).alias("lookup"), *PERSON_COLUMNS)


def distinct_cities(persons: DataFrame) -> DataFrame:
    """Distinct folded cities, labelled by their smallest spelling, sorted by folded city."""
    spellings = persons.select("city").distinct()
    merged = spellings.groupBy(fold("city").alias("_k")).agg(F.min("city").alias("city"))
    return merged.orderBy(F.col("_k").asc_nulls_first()).select("city")


def with_lookup_keys(persons: DataFrame) -> DataFrame:
    """Persons rows with folded ``paternal_key``, ``first_key`` and ``city_key``."""
    return persons.select(*PERSON_COLUMNS, *[fold(src).alias(key) for key, src in LOOKUP_KEYS.items()])


def output_partitions(df: DataFrame) -> int:
    """Files to write for a stored copy: one per input split, at least the shuffle partition count."""
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, df.rdd.getNumPartitions())


def store_lookup_layout(persons: DataFrame, path: str, n_partitions: int | None = None) -> None:
    """Store the register with folded keys, clustered for lookups.

    Range partitioning on the keys plus a row hash spreads even one very
    common surname over many files; sorting inside each file makes row-group
    statistics selective, and bloom filters cover first name and city.
    """
    keyed = with_lookup_keys(persons)
    keys = list(LOOKUP_KEYS)
    spread = F.xxhash64(*PERSON_COLUMNS).alias("_spread")
    n = n_partitions or output_partitions(persons)
    clustered = (
        keyed.withColumn("_spread", spread)
        .repartitionByRange(n, *keys, "_spread")
        .sortWithinPartitions(*keys, "_spread")
        .drop("_spread")
    )
    writer = clustered.write.mode("errorifexists")
    for key in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer.parquet(path)


CLIENT_LOOKUP_SQL_TERMS = {
    "equals": "{c} = '{v}'",
    "prefix": "starts_with({c}, '{v}')",
    "contains": "contains({c}, '{v}')",
}


def _client_lookup_sql() -> str:
    parts = []
    for tag, terms in SEARCHES.items():
        conds = " AND ".join(
            CLIENT_LOOKUP_SQL_TERMS[t].format(c=f"strip_accents(lower({c}))", v=fold_text(v)) for c, t, v in terms
        )
        parts.append(
            f"SELECT '{tag}' AS lookup, client_id, first_name, middle_name, paternal_surname, "
            f"maternal_surname, city FROM persons WHERE {conds}"
        )
    return "\nUNION ALL\n".join(parts)


CLIENT_LOOKUP_SQL = _client_lookup_sql()

DISTINCT_CITIES_SQL = """
SELECT min(city) AS city FROM persons GROUP BY strip_accents(lower(city))
ORDER BY strip_accents(lower(city)) ASC NULLS FIRST
"""

CLIENT_LOOKUP_LAYOUT_SQL = """
SELECT client_id, first_name, middle_name, paternal_surname, maternal_surname, city,
       strip_accents(lower(paternal_surname)) AS paternal_key,
       strip_accents(lower(first_name)) AS first_key,
       strip_accents(lower(city)) AS city_key
FROM persons
"""
