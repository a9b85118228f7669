"""Reading the stored portfolio tables.

Tables are Parquet, one dataset per table under a data directory.  They are
read with their declared schema, so no footer has to be inspected to infer
types, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartera.sources.schemas import LANDING_LINES, TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False, min_partitions: int | None = None
) -> DataFrame:
    """One stored table (``loans``, ``persons``, ``companies``, ``issuers``, ``landing_lines``).

    With ``spread``, a table stored in fewer splits than the cluster has cores
    (a small table written as one row group) is spread round-robin over
    ``min_partitions`` (default: the default parallelism), so heavy row-level
    work such as parsing text is not stuck in one task.  Large tables already
    scan in many splits and are read as they are.  Round-robin repartitioning
    references no column, so column pruning and filter pushdown still reach
    the scan.
    """
    path = table_path(data_dir, name)
    if name in TABLES:
        df = spark.read.schema(TABLES[name].struct).parquet(path)
    elif name == "landing_lines":
        df = spark.read.schema(LANDING_LINES).parquet(path)
    else:
        df = spark.read.parquet(path)
    target = min_partitions or spark.sparkContext.defaultParallelism
    if spread and df.rdd.getNumPartitions() < target:
        df = df.repartition(target)
    return df


def table_glob(data_dir: str, name: str) -> str:
    """Glob matching table ``name`` in ``data_dir`` and nothing else.

    A stream source takes a single file only through a glob, hence the one-letter class.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def landing_glob(data_dir: str) -> str:
    """Glob matching the landing lines delivered to ``data_dir``."""
    return table_glob(data_dir, "landing_lines")
