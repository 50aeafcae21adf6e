"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, folder)``, where ``folder`` holds the tables
``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations`` as ``<name>.parquet``, and works on every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressrun.llm import (chats, contamination, fingerprints, licenses, near_duplicates, packing, quality, ranking, repeats,
                          secrets, toxicity, warc, whitening)
from pressrun.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those labelled good, with the counts behind the verdict."""
    trusted = quality.trusted_ids(_table(spark, folder, "labels"))
    return quality.select_quality(_table(spark, folder, "documents"), trusted)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items word for word."""
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "matches")


# The annotated categories in the order in which the classifiers are chained.
CATEGORIES = ["quality", "toxic"]


def toxicity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted categories of every document and whether it is toxic."""
    docs = _table(spark, folder, "documents")
    chain = toxicity.fit_chain(docs, _table(spark, folder, "labels"), CATEGORIES)
    judged = toxicity.predict_chain(docs, chain, CATEGORIES)
    return judged.withColumn("toxic", F.col("p_toxic") >= 0.5)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with those that only their rarity gives away."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind, *_ in secrets.PATTERNS], F.sha2(secrets.describe(F.col("known")), 256).alias("base_sha256"),
                        secrets.describe(F.col("spans")).alias("spans"), secrets.describe(F.col("copied")).alias("copied"),
                        F.array_join(F.transform("holders", lambda h: F.concat_ws(":", h["start"], h["end"], h["owners"], h["repositories"])), ",").alias("holders"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, where, and those whose text it quotes."""
    found = licenses.label_licenses(_table(spark, folder, "documents"))
    named = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.get("places", F.lit(0))["start"].cast("long").alias("first_word"),
                        F.element_at(F.when(F.size("places") > 0, F.col("places")), -1)["start"].cast("long").alias("last_word"),
                        F.array_join(named, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def warc_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back as one capture."""
    archives = run_folder(spark, "warc")
    pages = _table(spark, folder, "pages")
    warc.write_archives(pages, archives)
    captures = warc.assemble_captures(warc.read_records(spark, archives, with_payload=False))
    kind = pages.schema["page_id"].dataType
    return captures.select(warc.captured_id(F.col("capture_id")).cast(kind).alias("page_id"),
                           "response.payload_bytes", "response.payload_digest", "response.record_type",
                           warc.captured_id(F.col("response.refers_to")).cast(kind).alias("refers_to"),
                           "response.intact", F.col("request.target_uri").alias("url"))


def chat_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations without those that a longer one continues, rendered for training."""
    return chats.render_conversations(_table(spark, folder, "conversations"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    """The vocabulary used for packing, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-identical documents that each document belongs to."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages found elsewhere, and what is left of it."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    gone = F.aggregate("removed", F.lit(0), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", gone.cast("long").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranking.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding in up to 16 uncorrelated components, one row per component."""
    found, model, error = whitening.whiten(_table(spark, folder, "embeddings"))
    shares = F.array(*[F.lit(float(e) / model.trace) for e in model.eigenvalues]).cast("array<double>")
    parts = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return parts.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group that close fingerprints link it to."""
    found = fingerprints.group_fingerprints(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
