"""Storage layouts that make later work cheaper; results never change.

* :func:`store_loans_by_person` buckets the drawdowns by ``person_id`` and
  sorts each bucket.  Joins and aggregations by borrower on the stored table
  then need no shuffle of the largest table: Spark reads the buckets as
  already hash-partitioned on the key.
* The lookup layout of the person register lives in :mod:`cartera.plans.lookup`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_loans_by_person(loans: DataFrame, table_name: str, path: str, n_buckets: int | None = None) -> DataFrame:
    """Store ``loans`` as a bucketed table at ``path``, registered as ``table_name``.

    ``n_buckets`` defaults to the larger of the session's shuffle partition
    count and the number of input splits, so buckets stay about the size of an
    input split as the table grows, and a join with a table shuffled on
    ``person_id`` into as many partitions matches bucket for bucket.  It never
    exceeds the number of buckets that the session allows.  Adaptive execution
    splits the write of a borrower with very many drawdowns over several tasks
    and files of the bucket.
    """
    spark = loans.sparkSession
    n = n_buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), loans.rdd.getNumPartitions())
    n = min(n, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    (
        loans.hint("rebalance", n, "person_id")
        .write.mode("errorifexists")
        .format("parquet")
        .option("path", path)
        .bucketBy(n, "person_id")
        .sortBy("person_id")
        .saveAsTable(table_name)
    )
    return spark.table(table_name)


LOANS_AS_STORED_SQL = """
SELECT group_code, person_id, opened_raw, amount, writeoff_raw, writeoff_amount FROM loans
"""
