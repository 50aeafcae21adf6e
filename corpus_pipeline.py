"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)``, works
on all documents that the step before kept and returns a DataFrame; all but the
last return the columns of the documents.  ``folder`` holds the tables that
judge them: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressrun.llm import contamination, near_duplicates, packing, secrets, toxicity
from pressrun.llm.jobs import CATEGORIES, tokenizer_file
from pressrun.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the classifiers find toxic."""
    return toxicity.remove_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"), CATEGORIES)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-identical ones."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that repeat benchmark items."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials within the texts."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_contamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, keeping each one's result in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
