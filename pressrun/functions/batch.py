"""Batch labels derived from the run (batch) date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressrun.constants import BATCH_STAMP_FORMAT, RAW_FILE_PREFIX, RAW_FILE_SUFFIX


def batch_stamp(c: str | Column) -> Column:
    """The batch date as two-digit year, month and day, e.g. '250304'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, BATCH_STAMP_FORMAT)


def raw_file_name(c: str | Column) -> Column:
    """The raw file name of a batch date: prefix + stamp + '.json'."""
    return F.concat(F.lit(RAW_FILE_PREFIX), batch_stamp(c), F.lit(RAW_FILE_SUFFIX))
