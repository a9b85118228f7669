"""From raw documents to packed training sequences.

:data:`STAGES` lists the stages in order.  Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame, which is stored and read again as the next stage's ``docs``; all but the last return
the columns of ``documents``.  A stage that is lost or stopped starts from its stored input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.credentials import mask_secrets
from cartera.llm.leaks import clean_documents
from cartera.llm.packing import pack_documents
from cartera.llm.quality import fit_quality, quality_verdict
from cartera.llm.similar import one_of_each_class
from cartera.llm.tokens import tokenizer_folder
from cartera.sources.sinks import publish_table
from cartera.sources.tables import table_path
from cartera.sources.workspace import run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    forest = fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(quality_verdict("text", forest)["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return clean_documents(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts and correct the text lengths."""
    masked = mask_secrets("text")
    length = F.length(masked).cast(docs.schema["n_chars"].dataType)
    return docs.withColumns({"text": masked, "n_chars": F.when(masked != F.col("text"), length).otherwise(F.col("n_chars"))})


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs, tokenizer_folder())


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the pieces of :func:`cartera.llm.packing.pack_documents`."""
    folder, docs = run_dir(spark, "corpus"), spark.read.parquet(table_path(data_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        publish_table(stage(spark, docs, data_dir), path)
        docs = spark.read.parquet(path)
    return docs
