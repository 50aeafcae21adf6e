"""Text predicates.

"Blank" means empty or made only of whitespace, where whitespace is the set of
characters Python's ``str.isspace`` accepts: U+0009-000D, U+001C-001F, U+0085
and every Unicode separator (category Z).  Spark's ``trim`` strips only the
space character and Java's ``\\s`` knows six characters, so the set is spelled
out as a character class.  A value has text when it contains at least one
character outside that class.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# One character that is not whitespace (Java regex; also valid in RE2).
NON_BLANK = r"[^\x09-\x0D\x1C-\x1F\x85\p{Z}]"
# A run of whitespace characters.
WHITESPACE_RUN = r"[\x09-\x0D\x1C-\x1F\x85\p{Z}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c: str | Column) -> Column:
    """True when the value is non-null and not blank; never null."""
    return F.coalesce(_col(c).rlike(NON_BLANK), F.lit(False))


def is_blank(c: str | Column) -> Column:
    """True when the value is non-null and empty or whitespace only; never null."""
    col = _col(c)
    return col.isNotNull() & ~F.coalesce(col.rlike(NON_BLANK), F.lit(False))


def blank_to_null(c: str | Column) -> Column:
    """The value when it has text, otherwise null (untrimmed when kept)."""
    col = _col(c)
    return F.when(col.rlike(NON_BLANK), col)


def normalize_text(c: str | Column) -> Column:
    """Unicode NFC, lower case, trimmed, whitespace runs collapsed to one space.

    Spark has no Unicode normalisation function, so this one step runs in
    Python, vectorised over Arrow batches.  The function is defined inside
    this call so that it is shipped to executors by value: they need only
    the standard library and pandas, not this package.
    """
    def normalize(values: pd.Series) -> pd.Series:
        import unicodedata

        def one(value):
            if value is None:
                return None
            return " ".join(unicodedata.normalize("NFC", value).lower().split())
        return values.map(one)

    return F.pandas_udf(normalize, StringType())(_col(c))


def lower_each(text: Column) -> Column:
    """Lower case with one character for each.

    Spark's own ``lower`` writes a dotted capital I as two characters and a capital
    sigma by its place in the word, so these two are replaced first.
    """
    return F.lower(F.translate(text, "\u0130\u03A3", "i\u03C3"))
