"""Column expressions shared by the operators.  All are built-in Spark
expressions (JVM side, code-generated) except ``normalize_text``, an
Arrow-batched pandas UDF for Unicode NFC normalisation, which Spark lacks."""

from pressrun.functions.text import (NON_BLANK, WHITESPACE_RUN, blank_to_null, has_text,
                                     is_blank, lower_each, normalize_text)
from pressrun.functions.urls import url_is_valid
from pressrun.functions.times import PUBLISHED_FORMATS, published_format, published_instant
from pressrun.functions.batch import batch_stamp, raw_file_name

__all__ = [
    "NON_BLANK", "WHITESPACE_RUN", "blank_to_null", "has_text", "is_blank", "lower_each",
    "normalize_text",
    "url_is_valid", "PUBLISHED_FORMATS", "published_format", "published_instant",
    "batch_stamp", "raw_file_name",
]
