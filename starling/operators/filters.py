"""Row conditions on timestamps: not in the future, and in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starling.functions.parse import timestamp_literal


def not_future(cols: Sequence[str], as_of) -> Column:
    """True when every timestamp is at or before ``as_of`` (a NULL fails)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) <= timestamp_literal(as_of))
    return F.coalesce(cond, F.lit(False))


def in_order(pairs: Sequence[tuple[str, str]]) -> Column:
    """True when each (earlier, later) pair is in order; equality passes, NULL fails."""
    cond = F.lit(True)
    for a, b in pairs:
        cond = cond & (F.col(a) <= F.col(b))
    return F.coalesce(cond, F.lit(False))
