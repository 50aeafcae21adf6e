"""Partitioned Parquet tables maintained by streaming micro-batches."""

from __future__ import annotations

import uuid
from typing import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class PartitionedTable:
    """A Parquet table partitioned by ``partition_cols`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 partition_cols: tuple[str, ...]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_cols = partition_cols

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.root).schema
            return True
        except AnalysisException:
            return False

    def read(self, column: str | None = None, values: Iterable | None = None) -> DataFrame:
        """The table (empty when not yet written), optionally only the
        partitions where ``column`` is in ``values`` (pruned at the scan)."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        df = (self.spark.read.schema(self.schema).parquet(self.root)
                  .select(*[f.name for f in self.schema.fields]))
        if column is not None:
            df = df.where(F.col(column).isin(list(values)))
        return df

    def _staged(self, rows: DataFrame, staging_root: str | None) -> DataFrame:
        rows = rows.select(*[f.name for f in self.schema.fields])
        if staging_root is None:
            return rows
        stage = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex[:12]}"
        rows.write.parquet(stage)
        return self.spark.read.schema(self.schema).parquet(stage)

    def replace_partitions(self, rows: DataFrame, staging_root: str | None = None) -> None:
        """Replace exactly the partitions present in ``rows``.

        Pass ``staging_root`` when ``rows`` is computed from this table: the
        rows are then materialised first, since a table must not be
        overwritten while the plan writing it still reads it.
        """
        (self._staged(rows, staging_root).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(*self.partition_cols).parquet(self.root))

    def overwrite(self, rows: DataFrame, staging_root: str | None = None) -> None:
        """Replace the whole table (staged first when ``staging_root`` is given)."""
        writer = self._staged(rows, staging_root).write.mode("overwrite")
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        writer.parquet(self.root)


def distinct_values(df: DataFrame, column: str) -> list:
    """The distinct values of a low-cardinality column of a micro-batch."""
    return [r[0] for r in df.select(column).distinct().collect()]
