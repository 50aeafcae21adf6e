"""The raw zone: cleaned, not yet deduplicated articles, one partition per
batch date.

Two layouts are supported:

* **JSON Lines** (``write_raw_zone`` / ``read_raw_zone``), the working format:
  splittable, one object per line, partitioned by ``batch_date`` so a rerun
  replaces exactly one date (dynamic partition overwrite) and a reader of one
  date prunes every other directory.  Null fields are written out explicitly
  and ``ingest_seq`` is stored, so a replay keeps the original ids.
* **JSON array files** (``write_array_files`` / ``read_array_files``), the
  legacy hand-off format: one indented JSON array per date.  An array file
  cannot be split, so each date is written by one task and read by one task
  (streamed element by element); use it only for exchange with tools that
  expect it.
"""

from __future__ import annotations

from datetime import date
from typing import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from pressrun.schemas import ARTICLE_FEED, ARTICLE_FIELDS, RECORD

RAW_SCHEMA = ARTICLE_FEED  # every feed column, ingest_seq included


def has_stream_log(spark: SparkSession, root: str) -> bool:
    """Whether a stream writes to ``root``; readers then see only the files in its log."""
    try:
        spark.read.text(f"{root.rstrip('/')}/_spark_metadata")
        return True
    except AnalysisException:
        return False


def has_batch_rows(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` holds rows that batch runs wrote; a stream's log would hide them."""
    try:
        return not has_stream_log(spark, root) and not spark.read.text(root).isEmpty()
    except AnalysisException:
        return False


def write_raw_zone(clean: DataFrame, root: str, date_col: str = "batch_date") -> None:
    """Write (or replace) the partitions of the dates present in ``clean``.

    Dates absent from ``clean`` keep their earlier partition, so a batch with
    no clean row writes nothing.  A raw zone that a stream writes is refused.
    """
    if has_stream_log(clean.sparkSession, root):
        raise ValueError(f"a stream writes to {root}; rows added by a batch would stay hidden there")
    (clean.write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic")
          .option("ignoreNullFields", "false")
          .partitionBy(date_col)
          .json(root))


def read_raw_zone(spark: SparkSession, root: str, dates: Iterable[date] | None = None,
                  schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Read the raw zone back with its declared schema.

    With ``dates`` only those partitions are read; a date without a partition
    is an error (a missing raw file stops the run).
    """
    reader = spark.read.schema(schema).option("basePath", root)
    if dates is None:
        return reader.json(root)
    paths = [f"{root.rstrip('/')}/batch_date={d.isoformat()}" for d in dates]
    return reader.json(paths)


def _json_value(col: str):
    """The JSON text of a string value ('null' for null), Unicode unescaped."""
    return F.regexp_extract(F.to_json(F.array(F.col(col))), r"(?s)^\[(.*)\]\z", 1)


def write_array_files(clean: DataFrame, root: str, fields=ARTICLE_FIELDS,
                      date_col: str = "batch_date", seq: str = "ingest_seq",
                      indent: int = 4) -> None:
    """Write one indented JSON array file per date, records in position order.

    Each record becomes a block of lines; the first record of a date opens the
    array and the last one closes it (first and last come from a per-date
    aggregate, one row per date).  Rows are then routed to one task per date
    and sorted by position, so every date directory holds a single file.
    """
    pad, pad2 = " " * indent, " " * (2 * indent)
    body = F.concat_ws(",\n", *[F.concat(F.lit(f'{pad2}"{f}": '), _json_value(f)) for f in fields])
    block = F.concat(F.lit(pad + "{\n"), body, F.lit("\n" + pad + "}"))
    bounds = clean.groupBy(date_col).agg(F.min(seq).alias("_first"), F.max(seq).alias("_last"))
    lines = (clean.join(bounds, on=date_col)
                  .select(date_col, seq,
                          F.concat(F.when(F.col(seq) == F.col("_first"), F.lit("[\n")).otherwise(F.lit("")),
                                   block,
                                   F.when(F.col(seq) == F.col("_last"), F.lit("\n]")).otherwise(F.lit(",")))
                          .alias("value")))
    (lines.repartition(date_col)
          .sortWithinPartitions(date_col, seq)
          .select(date_col, "value")
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy(date_col).text(root))


def read_array_files(spark: SparkSession, root: str, fields=ARTICLE_FIELDS,
                     dates: Iterable[date] | None = None) -> DataFrame:
    """Read array files back: one row per element with its 0-based position.

    Spark's multi-line JSON reader streams the elements of each array (no
    whole-file string), and returns them in file order; each element gets an
    increasing id as it is read, and its position is its rank among the
    elements of its file.
    """
    schema = StructType([f for f in RECORD.fields if f.name in fields]
                        + [StructField("batch_date", DateType())])
    reader = spark.read.schema(schema).option("multiLine", "true").option("basePath", root)
    if dates is None:
        raw = reader.json(root)
    else:
        raw = reader.json([f"{root.rstrip('/')}/batch_date={d.isoformat()}" for d in dates])
    ordered = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.monotonically_increasing_id().alias("_read_order"))
    position = F.row_number().over(Window.partitionBy("_file").orderBy("_read_order")) - 1
    return ordered.select("batch_date", position.cast("int").alias("position"),
                          *[F.col(f) for f in fields])
