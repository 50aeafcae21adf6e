"""Row-level quality rules: required fields, author default, URL flag,
schema conformance and the subscription filters.

None of these shuffles; they fuse into the scan's whole-stage-codegen stage.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressrun.constants import (DEFAULT_AUTHOR, DEFAULT_COUNTRIES, DEFAULT_KEYWORD,
                                REQUIRED_FIELDS)
from pressrun.functions import (NON_BLANK, blank_to_null, has_text, lower_each, published_instant,
                                url_is_valid)


def _all(cols: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols)


def _any(cols: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def is_clean(cols: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """True when every required field is non-null and not blank (never null)."""
    return _all(has_text(c) for c in cols)


def has_null_required(cols: Sequence[str] = REQUIRED_FIELDS) -> Column:
    return _any(F.col(c).isNull() for c in cols)


def drop_null_required(df: DataFrame, cols: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows where any required field is null (blank values are kept)."""
    return df.dropna(how="any", subset=list(cols))


def drop_blank_required(df: DataFrame, cols: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows where any required field is blank; nulls and kept values are
    left untouched (no trimming)."""
    return df.where(_all(F.col(c).isNull() | F.col(c).rlike(NON_BLANK) for c in cols))


def keep_clean(df: DataFrame, cols: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Both rules at once: keep rows whose required fields all have text."""
    return df.where(is_clean(cols))


def author_or_default(col: str = "author", default: str = DEFAULT_AUTHOR) -> Column:
    return F.coalesce(blank_to_null(col), F.lit(default))


def fill_default_author(df: DataFrame, col: str = "author",
                        default: str = DEFAULT_AUTHOR) -> DataFrame:
    """Give a null or blank author the fixed label; other values stay as they are."""
    return df.withColumn(col, author_or_default(col, default))


def flag_valid_url(df: DataFrame, col: str = "url", out: str = "url_valid") -> DataFrame:
    """Add the boolean URL flag (see ``functions.url_is_valid``)."""
    return df.withColumn(out, url_is_valid(col))


def conform_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Append every expected column the frame lacks, as typed nulls.

    Existing columns keep their values and order; this is how a batch whose
    records had no 'author' key still lands with an author column.
    """
    present = set(df.columns)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in expected.fields
               if f.name not in present}
    return df.withColumns(missing) if missing else df


def filter_keyword_country(df: DataFrame, keyword: str = DEFAULT_KEYWORD,
                           countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Articles whose title or description contains the keyword, ignoring case,
    and whose country is one of the requested ones.

    Both sides are lower-cased character by character, so accents still count.  A
    null field cannot match and a null country never matches.
    """
    needle = lower_each(F.lit(keyword))
    mention = (lower_each(F.col("title")).contains(needle)
               | lower_each(F.col("description")).contains(needle))
    return df.where(mention & F.col("country").isin(list(countries)))


def day_start(date_col: str | Column) -> Column:
    """Midnight UTC of a date, as a timestamp, independent of the session zone."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.timestamp_seconds(F.unix_date(col).cast("long") * 86400)


def filter_recent(df: DataFrame, date_col: str = "batch_date",
                  published_col: str = "published_at",
                  out: str = "published_ts") -> DataFrame:
    """Keep rows published within the 24 hours that end at the close of their
    batch date: (midnight UTC of the date, midnight UTC of the next day]."""
    instant = published_instant(published_col)
    start = day_start(date_col)
    end = day_start(F.date_add(F.col(date_col), 1))
    return (df.withColumn(out, instant)
              .where((F.col(out) > start) & (F.col(out) <= end)))


def clean_articles(df: DataFrame, cols: Sequence[str] = REQUIRED_FIELDS,
                   author_col: str = "author", default: str = DEFAULT_AUTHOR) -> DataFrame:
    """Keep complete rows and default their author; everything else untouched."""
    return fill_default_author(keep_clean(df, cols), author_col, default)
