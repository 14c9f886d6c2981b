"""De-duplication and top-1 per group, written as aggregations.

Keeping "the first row per key" is an aggregation of ``min(struct(order columns, rest))``, not a
window: the aggregation is combined map-side before the shuffle, so a key that holds a third of
all rows is reduced to one row per input partition instead of being sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows."""
    return df.distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None
                  ) -> DataFrame:
    """One row per key: the smallest by ``order_by`` (ascending, NULLs last), then by every other
    column in schema order, so the choice is total and repeatable.  Column order is kept."""
    keys = list(keys)
    order_by = list(order_by) if order_by is not None else []
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordered = order_by + rest
    fields = []
    for i, c in enumerate(ordered):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    pos = {c: i for i, c in enumerate(ordered)}
    return best.select(*[
        F.col(c) if c in keys else F.col(f"_best.v{pos[c]}").alias(c) for c in df.columns
    ])


def dedup_by_key(df: DataFrame, key: Sequence[str] | str, order_by: Sequence[str] | None = None
                 ) -> DataFrame:
    """Keep one row per key, chosen by ``order_by`` then all other columns (see first_per_key)."""
    keys = [key] if isinstance(key, str) else list(key)
    return first_per_key(df, keys, order_by)


def group_centroid(df: DataFrame, keys: Sequence[str], lat: str, lng: str,
                   freq: str = "freq") -> DataFrame:
    """Mean latitude, mean longitude and row count per group (partial aggregation)."""
    return df.groupBy(*keys).agg(
        F.avg(lat).alias(lat), F.avg(lng).alias(lng), F.count(F.lit(1)).alias(freq)
    )


def most_frequent_per_key(df: DataFrame, key: str, freq: str, tie_break: Sequence[str]
                          ) -> DataFrame:
    """Top-1 group per key: the largest ``freq``, ties to the smallest ``tie_break`` values.

    Runs as an aggregation of the negated frequency first, so no window and no sort of a hot key.
    """
    others = [c for c in df.columns if c not in (key, freq) and c not in tie_break]
    fields = [(-F.col(freq)).alias("f")]
    for i, c in enumerate(list(tie_break) + others):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    names = list(tie_break) + others
    best = df.groupBy(key).agg(F.min(F.struct(*fields)).alias("_best"))
    cols = []
    for c in df.columns:
        if c == key:
            cols.append(F.col(key))
        elif c == freq:
            cols.append((-F.col("_best.f")).alias(freq))
        else:
            cols.append(F.col(f"_best.v{names.index(c)}").alias(c))
    return best.select(*cols)
