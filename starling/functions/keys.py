"""Deterministic surrogate keys.

A key is the MD5 of the table name and the natural key, laid out as a 36-character
8-4-4-4-12 string.  Re-running a load gives the same keys, so loads can be compared and
repeated; version keys also hash the version's start time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEP = "\x1f"
_NULL = "\x00"


def surrogate_key(namespace: str, *cols: Column | str) -> Column:
    """36-character key from a namespace and the given columns; NULL parts are marked so that
    (NULL, 'a') and ('a', NULL) differ."""
    parts = [F.lit(namespace)]
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(c.cast("string"), F.lit(_NULL)))
    h = F.md5(F.concat_ws(_SEP, *parts))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
