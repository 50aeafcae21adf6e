"""The URL validity rule of the article fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressrun.constants import VALID_URL_PREFIXES


def url_is_valid(c: str | Column, prefixes=VALID_URL_PREFIXES) -> Column:
    """True exactly when the URL starts with one of the prefixes.

    Case-sensitive and untrimmed: 'HTTP://x' and ' https://x' are invalid,
    'https://' alone is valid.  A null URL is invalid; the result is never null.
    """
    col = F.col(c) if isinstance(c, str) else c
    test = None
    for prefix in prefixes:
        one = col.startswith(prefix)
        test = one if test is None else (test | one)
    return F.coalesce(test, F.lit(False))
