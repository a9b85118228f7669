"""Issuer ratings on one scale, and the employers that are rated issuers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.functions.money import SUM_TYPE
from cartera.functions.text import fold
from cartera.operators.grouping import folded_key, folded_labels, sum_by_folded
from cartera.plans import duck

# Long-term grades from best to worst in the two notations that agencies use; the second has no D.
LETTER_GRADES = "AAA AA+ AA AA- A+ A A- BBB+ BBB BBB- BB+ BB BB- B+ B B- CCC+ CCC CCC- CC C D".split()
NUMBER_GRADES = "Aaa Aa1 Aa2 Aa3 A1 A2 A3 Baa1 Baa2 Baa3 Ba1 Ba2 Ba3 B1 B2 B3 Caa1 Caa2 Caa3 Ca C".split()
GRADE_LEVELS = {g.lower(): level for grades in (NUMBER_GRADES, LETTER_GRADES) for level, g in enumerate(grades, 1)}
# Marks of the Mexican scale around a grade.
GRADE_PATTERN = r"^(?:mx|hr)?([a-d]+[-+123]?)(?:\(mex\)|\.mx)?\z"
AGENCIES = ["sp", "md", "ft", "hr"]


def rating_level(rating: Column | str) -> Column:
    """Level of a rating text from 1 (best) to 22; NULL for anything that is no grade.

    Case and spaces do not matter, and any notation may stand in any agency's column.
    """
    text = F.translate(F.lower(F.col(rating) if isinstance(rating, str) else rating), " ", "")
    levels = F.create_map(*[F.lit(x) for pair in GRADE_LEVELS.items() for x in pair])
    return F.try_element_at(levels, F.regexp_extract(text, GRADE_PATTERN, 1))


def issuer_ratings(issuers: DataFrame) -> DataFrame:
    """Every issuer row with its four ratings as levels of one scale."""
    return issuers.select("*", *[rating_level(f"rating_{agency}").alias(f"level_{agency}") for agency in AGENCIES])


def name_key(name: str) -> Column:
    """A company name without case, accents, spaces and punctuation; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(fold(name), "[^a-z0-9]", ""), F.lit(""))


def rated_employers(companies: DataFrame, issuers: DataFrame, loans: DataFrame) -> DataFrame:
    """Company codes whose name is that of a rated issuer, with the range of its levels and the money lent to its staff.

    Issuers are reduced to one row per name and drawdowns to one per code before the join, so a
    drawdown counts once however many rows match.
    """
    levels = [F.col(f"level_{agency}") for agency in AGENCIES]
    rated = issuer_ratings(issuers).groupBy(name_key("legal_name").alias("name")).agg(
        F.min(F.least(*levels)).alias("best_level"), F.max(F.greatest(*levels)).alias("worst_level")
    )
    code = folded_key("group_code")
    matched = companies.select(fold("group_code").alias(code), name_key("company_name").alias("name")).where(F.col(code).isNotNull())
    ranges = matched.join(rated, "name").groupBy(code).agg(F.min("best_level").alias("best_level"), F.max("worst_level").alias("worst_level"))
    lent = sum_by_folded(loans, ["group_code"], {"n_loans": F.count("*"), "total_amount": F.sum("amount").cast(SUM_TYPE)}).drop("group_code")
    found = ranges.join(folded_labels(companies, "group_code"), code).join(lent, code, "left")
    return found.select(
        "group_code", "best_level", "worst_level", F.coalesce("n_loans", F.lit(0)).cast("long").alias("n_loans"),
        F.coalesce("total_amount", F.lit(0)).cast(SUM_TYPE).alias("total_amount"),
    )


def _level_sql(column: str) -> str:
    grade = f"regexp_extract(replace(lower({column}), ' ', ''), '^(mx|hr)?(.*?)(\\(mex\\)|\\.mx)?$', 2)"
    cases = reduce(lambda sql, pair: f"{sql} WHEN '{pair[0]}' THEN {pair[1]}", GRADE_LEVELS.items(), f"CASE {grade}")
    return f"CAST({cases} END AS INTEGER)"


ISSUER_RATINGS_SQL = f"""
SELECT entity, legal_name, rating_sp, rating_md, rating_ft, rating_hr,
       {', '.join(f'{_level_sql(f"rating_{a}")} AS level_{a}' for a in AGENCIES)}
FROM issuers
"""

RATED_EMPLOYERS_SQL = f"""
WITH rated AS (
  SELECT regexp_replace({duck.fold('legal_name')}, '[^a-z0-9]', '', 'g') AS name,
         least(level_sp, level_md, level_ft, level_hr) AS best, greatest(level_sp, level_md, level_ft, level_hr) AS worst
  FROM ({ISSUER_RATINGS_SQL})
),
firms AS (SELECT {duck.fold('group_code')} AS code, group_code, regexp_replace({duck.fold('company_name')}, '[^a-z0-9]', '', 'g') AS name FROM companies),
matched AS (SELECT code, min(best) AS best_level, max(worst) AS worst_level FROM firms JOIN rated USING (name) WHERE name <> '' AND code IS NOT NULL GROUP BY code),
labels AS (SELECT code, min(group_code) AS group_code FROM firms GROUP BY code),
lent AS (SELECT {duck.fold('group_code')} AS code, count(*) AS n, sum(amount) AS total FROM loans GROUP BY 1)
SELECT l.group_code, best_level, worst_level, CAST(coalesce(n, 0) AS BIGINT) AS n_loans, CAST(coalesce(total, 0) AS DECIMAL(25,2)) AS total_amount
FROM matched m JOIN labels l USING (code) LEFT JOIN lent USING (code)
"""
