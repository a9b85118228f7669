"""Reports that follow borrowers and drawdowns by age in months.

Drawdowns are added up by their raw date texts first, which are few, so that only those texts are
parsed and only one row per month and age meets a window.  Sums combine before they are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartera.functions.dates import parse_dmy
from cartera.functions.money import SUM_TYPE, percent
from cartera.functions.predicates import NO_WRITEOFF_DATE, written_off_by_amount
from cartera.plans import duck

# Day up to which losses are known when they are forecast.
FORECAST_AS_OF = dt.date(2025, 9, 30)


def months_between(later: Column, earlier: Column) -> Column:
    """Calendar months from one date's month to another's, as a whole number."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def writeoff_day(writeoff_raw: str = "writeoff_raw") -> Column:
    """The parsed write-off date; NULL where it is the date that stands for none."""
    return F.nullif(parse_dmy(writeoff_raw), F.lit(NO_WRITEOFF_DATE))


def losses_by_dates(loans: DataFrame) -> DataFrame:
    """``amount`` and ``writeoff`` (NULL without one) per ``opened_date`` and ``writeoff_date``, either may be NULL."""
    by_text = loans.groupBy("opened_raw", "writeoff_raw").agg(
        F.sum("amount").cast(SUM_TYPE).alias("amount"),
        F.sum(F.when(written_off_by_amount(), F.col("writeoff_amount"))).cast(SUM_TYPE).alias("writeoff"),
    )
    return by_text.select(parse_dmy("opened_raw").alias("opened_date"), writeoff_day().alias("writeoff_date"), "amount", "writeoff")


def vintage_loss_curve(loans: DataFrame) -> DataFrame:
    """Money written off by month of drawdown and age, in total up to that age and as a share of the money lent.

    Every vintage has a row for age 0.  Write-offs without an age (either date missing) come last, and
    drawdowns without a date form a vintage of their own.
    """
    zero = F.lit(0).cast(SUM_TYPE)
    # All money counts at age 0, which every vintage therefore has; write-offs also count at their own age.
    entries = F.array_compact(F.array(
        F.struct(F.lit(0).alias("age"), "amount", zero.alias("writeoff")),
        F.when(F.col("writeoff").isNotNull(), F.struct(
            months_between(F.col("writeoff_date"), F.col("opened_date")).alias("age"), zero.alias("amount"), F.col("writeoff"))),
    ))
    by_age = (
        losses_by_dates(loans).select(month_start(F.col("opened_date")).alias("vintage"), F.inline(entries))
        .groupBy("vintage", "age").agg(F.sum("amount").alias("amount"), F.sum("writeoff").cast(SUM_TYPE).alias("writeoff"))
    )
    vintage = Window.partitionBy("vintage")
    so_far = vintage.orderBy(F.asc_nulls_last("age")).rowsBetween(Window.unboundedPreceding, 0)
    summed = by_age.select(
        "vintage", "age", "writeoff", F.sum("writeoff").over(so_far).cast(SUM_TYPE).alias("cum_writeoff"),
        F.sum("amount").over(vintage).cast(SUM_TYPE).alias("total_amount"),
    )
    return summed.withColumn("cum_loss_pct", percent(F.col("cum_writeoff"), F.col("total_amount")))


def borrower_retention(loans: DataFrame) -> DataFrame:
    """Of the borrowers who started in a month, how many draw again after each number of months, and how much.

    Each borrower is reduced to one row per month first, so that the window over a borrower holds months,
    not drawdowns.  Drawdowns without a date are left out.
    """
    month = month_start(parse_dmy("opened_raw"))
    monthly = loans.select("person_id", "amount", month.alias("month")).where(F.col("month").isNotNull())
    monthly = monthly.groupBy("person_id", "month").agg(F.sum("amount").alias("amount"))
    started = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("person_id")))
    counted = started.groupBy("cohort", months_between(F.col("month"), F.col("cohort")).alias("months_since")).agg(
        F.count("*").alias("n_borrowers"), F.sum("amount").cast(SUM_TYPE).alias("total_amount")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_borrowers"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("retention_pct", percent(F.col("n_borrowers"), size))


def loss_forecast(loans: DataFrame, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """Final write-offs expected of each month's drawdowns, from how older months aged up to ``as_of``.

    Of the money lent in all months that have reached an age, a share was written off at that age.  A
    month's money is expected to lose the shares of all ages that it has yet to reach, on top of what it
    has lost.  Dates after ``as_of`` are not known yet.  Only one row per age meets the windows.
    """
    known = lambda name: F.when(F.col(name) <= F.lit(as_of), F.col(name))
    dated = losses_by_dates(loans).withColumns({"opened_date": known("opened_date"), "writeoff_date": known("writeoff_date")})
    by_age = dated.groupBy(
        month_start(F.col("opened_date")).alias("vintage"), months_between(F.col("writeoff_date"), F.col("opened_date")).alias("lost_at")
    ).agg(F.sum("amount").alias("amount"), F.coalesce(F.sum("writeoff"), F.lit(0)).alias("writeoff"))
    vintages = by_age.groupBy("vintage").agg(
        F.sum("amount").cast(SUM_TYPE).alias("total_amount"), F.sum("writeoff").cast(SUM_TYPE).alias("writeoff")
    ).withColumn("age", months_between(F.lit(as_of), F.col("vintage")))
    nothing = F.lit(0).cast(SUM_TYPE)
    lent = vintages.where("age is not null").select("age", F.col("total_amount").alias("lent"), nothing.alias("lost"))
    lost = by_age.where("lost_at >= 1").select(F.col("lost_at").alias("age"), nothing.alias("lent"), F.col("writeoff").cast(SUM_TYPE).alias("lost"))
    ages = lent.unionByName(lost).groupBy("age").agg(F.sum("lent").alias("lent"), F.sum("lost").alias("lost"))
    oldest_first = Window.orderBy(-F.col("age"))
    reached = F.sum("lent").over(oldest_first.rangeBetween(Window.unboundedPreceding, 0))
    rates = ages.withColumn("rate", F.when(reached > 0, F.col("lost").cast("double") / reached.cast("double")).otherwise(0.0))
    ahead = F.coalesce(F.sum("rate").over(oldest_first.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    to_come = rates.select(F.col("age").alias("_age"), ahead.alias("ahead"))
    expected = F.col("writeoff").cast("double") + F.col("total_amount").cast("double") * F.col("ahead")
    return vintages.join(to_come, F.col("age") == F.col("_age"), "left").select(
        "vintage", "total_amount", "writeoff", expected.alias("expected_writeoff")
    )


def status_by_month(persons: DataFrame, loans: DataFrame) -> DataFrame:
    """How many registered person IDs were inactive, active and blocked at the end of each month.

    An ID is blocked from its first dated write-off on, else from the first drawdown that was written off;
    before that it is active from its first drawdown on.  Without any date that counts from the first
    month.  Months run without gaps over all dates of the drawdowns.  IDs are reduced to the months in
    which they change, so only one row per month is summed up in order.
    """
    written_off, opened, closed = written_off_by_amount(), parse_dmy("opened_raw"), writeoff_day()
    summary = loans.select("person_id", written_off.alias("lost"), month_start(opened).alias("opened"), month_start(closed).alias("closed"))
    summary = summary.groupBy("person_id").agg(
        F.max("lost").alias("lost"), F.min("opened").alias("active"), F.max("opened").alias("latest"),
        F.min(F.when(F.col("lost"), F.col("closed"))).alias("closed"), F.max(F.when(F.col("lost"), F.col("closed"))).alias("last_closed"),
        F.min(F.when(F.col("lost"), F.col("opened"))).alias("lost_opened"),
    )
    span = summary.agg(
        F.least(F.min("active"), F.min("closed")).alias("first"), F.greatest(F.max("latest"), F.max("last_closed")).alias("last")
    )
    calendar = span.where("first is not null").select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    ids = persons.where(F.col("client_id").isNotNull()).select(F.col("client_id").cast("long").alias("client_id")).distinct()
    start = F.lit("0001-01-01").cast("date")  # before every month
    known = ids.join(summary, F.col("client_id") == F.col("person_id"), "left").select(
        F.when(F.col("person_id").isNotNull(), F.coalesce("active", start)).alias("active"),
        F.when(F.col("lost"), F.coalesce("closed", "lost_opened", start)).alias("blocked"),
    )
    same_months = known.groupBy("active", "blocked").agg(F.count("*").alias("n"))
    active_before = F.col("blocked").isNull() | (F.col("active") < F.col("blocked"))
    counts = ["n_inactive", "n_active", "n_blocked"]

    def change(month: Column, **by: int) -> Column:
        """From ``month`` on, counts differ by the given multiples of ``n``."""
        return F.struct(month.alias("month"), *[(F.col("n") * by.get(c, 0)).alias(c) for c in counts])

    changes = same_months.select(F.inline(F.array(
        change(start, n_inactive=1),
        change(F.when(active_before, F.col("active")), n_inactive=-1, n_active=1),
        change(F.when(active_before, F.col("blocked")), n_active=-1, n_blocked=1),
        change(F.when(~active_before, F.col("blocked")), n_inactive=-1, n_blocked=1),
    ))).where("month is not null")
    rows = changes.withColumn("shown", F.lit(False)).unionByName(
        calendar.select("month", *[F.lit(0).cast("long").alias(c) for c in counts], F.lit(True).alias("shown"))
    )
    by_month = rows.groupBy("month").agg(F.max("shown").alias("shown"), *[F.sum(c).alias(c) for c in counts])
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return by_month.select("month", "shown", *[F.sum(c).over(so_far).alias(c) for c in counts]).where("shown").drop("shown")


_DATED = f"""
dated AS (
  SELECT person_id, amount, writeoff_amount, writeoff_amount > 0 AS lost,
         {duck.dmy('opened_raw')} AS opened, nullif({duck.dmy('writeoff_raw')}, DATE '2000-01-01') AS closed
  FROM loans
)"""

_AGE = "CAST((year({0}) - year({1})) * 12 + month({0}) - month({1}) AS INTEGER)"

VINTAGE_LOSS_CURVE_SQL = f"""
WITH {_DATED},
lost AS (
  SELECT CAST(date_trunc('month', opened) AS DATE) AS vintage, {_AGE.format('closed', 'opened')} AS age, sum(writeoff_amount) AS writeoff
  FROM dated WHERE lost GROUP BY 1, 2
),
lent AS (SELECT CAST(date_trunc('month', opened) AS DATE) AS vintage, sum(amount) AS total FROM dated GROUP BY 1),
ages AS (SELECT vintage, age, writeoff FROM lost UNION ALL SELECT vintage, 0, 0 FROM lent),
summed AS (SELECT vintage, age, sum(writeoff) AS writeoff FROM ages GROUP BY vintage, age),
running AS (SELECT *, sum(writeoff) OVER (PARTITION BY vintage ORDER BY age NULLS LAST) AS cum FROM summed)
SELECT r.vintage, r.age, CAST(r.writeoff AS DECIMAL(25,2)) AS writeoff, CAST(r.cum AS DECIMAL(25,2)) AS cum_writeoff,
       CAST(l.total AS DECIMAL(25,2)) AS total_amount, {duck.pct('r.cum', 'l.total')} AS cum_loss_pct
FROM running r JOIN lent l ON r.vintage IS NOT DISTINCT FROM l.vintage
"""

BORROWER_RETENTION_SQL = f"""
WITH {_DATED},
started AS (SELECT person_id, min(opened) AS first FROM dated WHERE opened IS NOT NULL GROUP BY person_id),
sizes AS (SELECT date_trunc('month', first) AS cohort, count(*) AS n FROM started GROUP BY 1),
ages AS (
  SELECT date_trunc('month', first) AS cohort, {_AGE.format('opened', 'first')} AS months_since,
         count(DISTINCT d.person_id) AS n_borrowers, sum(amount) AS total
  FROM dated d JOIN started s ON d.person_id = s.person_id WHERE opened IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(a.cohort AS DATE) AS cohort, months_since, CAST(n_borrowers AS BIGINT) AS n_borrowers,
       CAST(total AS DECIMAL(25,2)) AS total_amount, {duck.pct('n_borrowers', 'n')} AS retention_pct
FROM ages a JOIN sizes s ON a.cohort = s.cohort
"""

LOSS_FORECAST_SQL = f"""
WITH {_DATED},
known AS (
  SELECT amount, writeoff_amount, lost, date_trunc('month', CASE WHEN opened <= DATE '{FORECAST_AS_OF}' THEN opened END) AS vintage,
         CASE WHEN closed <= DATE '{FORECAST_AS_OF}' THEN closed END AS closed
  FROM dated
),
vintages AS (
  SELECT vintage, {_AGE.format(f"DATE '{FORECAST_AS_OF}'", 'vintage')} AS age, sum(amount) AS total,
         coalesce(sum(writeoff_amount) FILTER (WHERE lost), 0) AS writeoff
  FROM known GROUP BY 1, 2
),
lost AS (SELECT {_AGE.format('closed', 'vintage')} AS age, sum(writeoff_amount) AS writeoff FROM known WHERE lost GROUP BY 1),
rates AS (
  SELECT l.age, CASE WHEN sum(v.total) > 0 THEN CAST(l.writeoff AS DOUBLE) / CAST(sum(v.total) AS DOUBLE) ELSE 0 END AS rate
  FROM lost l JOIN vintages v ON v.age >= l.age WHERE l.age >= 1 GROUP BY l.age, l.writeoff
)
SELECT CAST(vintage AS DATE) AS vintage, CAST(total AS DECIMAL(25,2)) AS total_amount, CAST(writeoff AS DECIMAL(25,2)) AS writeoff,
       CASE WHEN vintage IS NOT NULL THEN CAST(writeoff AS DOUBLE) + CAST(total AS DOUBLE)
            * coalesce((SELECT sum(rate) FROM rates r WHERE r.age > v.age), 0) END AS expected_writeoff
FROM vintages v
"""

STATUS_BY_MONTH_SQL = f"""
WITH {_DATED},
span AS (
  SELECT date_trunc('month', least(min(opened), min(closed) FILTER (WHERE lost))) AS first,
         date_trunc('month', greatest(max(opened), max(closed) FILTER (WHERE lost))) AS last
  FROM dated
),
months AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
borrowers AS (
  SELECT person_id, coalesce(min(opened), DATE '0001-01-01') AS active, bool_or(coalesce(lost, false)) AS lost,
         coalesce(min(closed) FILTER (WHERE lost), min(opened) FILTER (WHERE lost), DATE '0001-01-01') AS blocked
  FROM dated GROUP BY person_id
),
ids AS (SELECT DISTINCT client_id FROM persons WHERE client_id IS NOT NULL),
statuses AS (
  SELECT month, CASE WHEN b.lost AND date_trunc('month', b.blocked) <= month THEN 2
                     WHEN date_trunc('month', b.active) <= month THEN 1 ELSE 0 END AS level
  FROM months CROSS JOIN ids LEFT JOIN borrowers b ON b.person_id = ids.client_id
)
SELECT month, CAST(count(*) FILTER (WHERE level = 0) AS BIGINT) AS n_inactive, CAST(count(*) FILTER (WHERE level = 1) AS BIGINT) AS n_active,
       CAST(count(*) FILTER (WHERE level = 2) AS BIGINT) AS n_blocked
FROM statuses GROUP BY month
"""
