"""Publication-time text.

The feed carries ``published_at`` as text.  The warehouse keeps the text and
ranks it as text; where a real instant is needed it is parsed here.  Accepted
forms (D an ASCII digit):

* ``iso_offset`` - DDDD-DD-DDTDD:DD:DD followed by +DD:DD or -DD:DD
* ``iso_z``      - DDDD-DD-DDTDD:DD:DDZ
* ``space``      - DDDD-DD-DD DD:DD:DD, taken as UTC
Everything else (null, empty, 'ontem', ...) has no instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Anchored patterns of the publication-time classes (\z: absolute end).
ISO_OFFSET = rf"^{_DATE_TIME}T{_CLOCK}[+-][0-9]{{2}}:[0-9]{{2}}\z"
ISO_Z = rf"^{_DATE_TIME}T{_CLOCK}Z\z"
SPACE = rf"^{_DATE_TIME} {_CLOCK}\z"

# Class names in report order.
PUBLISHED_FORMATS = ("iso_offset", "iso_z", "space", "null", "other")

_WITH_ZONE = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def published_format(c: str | Column) -> Column:
    """The format class of a publication-time text (never null)."""
    col = _col(c)
    return (F.when(col.isNull(), F.lit("null"))
            .when(col.rlike(ISO_OFFSET), F.lit("iso_offset"))
            .when(col.rlike(ISO_Z), F.lit("iso_z"))
            .when(col.rlike(SPACE), F.lit("space"))
            .otherwise(F.lit("other")))


def published_instant(c: str | Column) -> Column:
    """The instant of a publication-time text, or null when it has none.

    The zone-less form is given an explicit 'Z' so the result does not depend
    on the session time zone; impossible dates (e.g. Feb 30) give null.
    """
    col = _col(c)
    return (F.when(col.rlike(ISO_OFFSET) | col.rlike(ISO_Z),
                   F.try_to_timestamp(col, F.lit(_WITH_ZONE)))
            .when(col.rlike(SPACE),
                  F.try_to_timestamp(F.concat(F.regexp_replace(col, " ", "T"), F.lit("Z")),
                                     F.lit(_WITH_ZONE))))
