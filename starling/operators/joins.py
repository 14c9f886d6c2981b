"""Join patterns of the warehouse loads.

No join here hints a broadcast of a table that grows with the data; Spark's adaptive execution
picks broadcast or sort-merge from runtime sizes and splits skewed partitions.  The only explicit
broadcasts are of tables whose size is fixed by definition (a lookup list, a junk dimension).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_translate(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str, value: str,
                     out: str) -> DataFrame:
    """Replace a code with its translation from a lookup; no match gives NULL."""
    small = lookup.select(F.col(lookup_key).alias("_lk"), F.col(value).alias("_lv"))
    joined = df.join(small, F.col(key) == F.col("_lk"), "left")
    cols = [c for c in df.columns if c != key]
    return joined.select(*cols, F.col("_lv").alias(out))


def fk_filter(child: DataFrame, parents: Sequence[tuple[Sequence[str], DataFrame, Sequence[str]]]
              ) -> DataFrame:
    """Keep child rows whose key exists in every parent: one left-semi join per parent, given as
    (child columns, parent frame, parent columns)."""
    out = child
    for child_cols, parent, parent_cols in parents:
        p = parent.select(*[F.col(pc).alias(f"_fk{i}") for i, pc in enumerate(parent_cols)])
        cond = [F.col(cc) == F.col(f"_fk{i}") for i, cc in enumerate(child_cols)]
        out = out.join(p, cond, "left_semi")
    return out


def key_lookup(df: DataFrame, dim: DataFrame, on: tuple[str, str], keys: dict[str, str],
               how: str = "inner") -> DataFrame:
    """Swap a natural key for surrogate keys: join ``df.on[0] = dim.on[1]`` and add
    ``keys`` (dimension column -> output name)."""
    left, right = on
    d = dim.select(F.col(right).alias("_nk"), *[F.col(k).alias(v) for k, v in keys.items()])
    return df.join(d, F.col(left) == F.col("_nk"), how).drop("_nk")


def differs(a: Column, b: Column, null_safe: bool = True) -> Column:
    """True when two values differ; with ``null_safe`` a change to or from NULL counts."""
    return ~a.eqNullSafe(b) if null_safe else (a != b)
