"""Slowly changing dimension merges as pure functions: (previous table, source) -> next table.

Parquet tables have no MERGE or UPDATE, so each load is one join of the source to the previous
table followed by a projection; the caller writes the result to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.config import CURRENT, EXPIRED, OPEN_END
from starling.functions.keys import surrogate_key
from starling.functions.parse import timestamp_literal
from starling.operators.joins import differs


def audit_stamps(created_at, modified_at, is_new, changed, as_of) -> list:
    """``created_at`` kept (or ``as_of`` for a new member); ``modified_at`` moved to ``as_of``
    only for a new member or a real change."""
    return [
        F.coalesce(created_at, timestamp_literal(as_of)).alias("created_at"),
        F.when(is_new | changed, timestamp_literal(as_of)).otherwise(modified_at).alias("modified_at"),
    ]


def scd1_merge(dim: DataFrame | None, source: DataFrame, key: str, tracked: Sequence[str],
               as_of, surrogate: str, namespace: str, null_safe: bool = True) -> DataFrame:
    """Type 1 upsert.

    ``source`` has one row per natural ``key`` with the ``tracked`` columns.  New members get a
    hashed ``surrogate`` key and ``created_at = modified_at = as_of``; members present in both
    keep their key and ``created_at``, take the source's attributes (a NULL overwrites), and move
    ``modified_at`` to ``as_of`` only when a tracked value changed.  Members absent from the
    source are kept unchanged.
    """
    cols = [surrogate, key, *tracked, "created_at", "modified_at"]
    src = source.select(key, *tracked)
    if dim is None:
        return src.select(
            surrogate_key(namespace, key).alias(surrogate), key, *tracked,
            timestamp_literal(as_of).alias("created_at"), timestamp_literal(as_of).alias("modified_at"),
        )
    s = src.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_s_{c}") for c in tracked],
                   F.lit(True).alias("_in_s"))
    d = dim.select(F.col(key).alias("_k"), F.col(surrogate).alias("_d_key"),
                   *[F.col(c).alias(f"_d_{c}") for c in tracked],
                   F.col("created_at").alias("_d_created"), F.col("modified_at").alias("_d_mod"),
                   F.lit(True).alias("_in_d"))
    j = s.join(d, "_k", "full_outer")
    in_s = F.col("_in_s").isNotNull()
    in_d = F.col("_in_d").isNotNull()
    changed = F.lit(False)
    for c in tracked:
        changed = changed | differs(F.col(f"_s_{c}"), F.col(f"_d_{c}"), null_safe)
    out = [
        F.coalesce(F.col("_d_key"), surrogate_key(namespace, F.col("_k"))).alias(surrogate),
        F.col("_k").alias(key),
    ]
    for c in tracked:
        out.append(F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_d_{c}")).alias(c))
    out.extend(audit_stamps(F.col("_d_created"), F.col("_d_mod"), ~in_d, in_s & changed, as_of))
    return j.select(*out).select(*cols)


def scd2_merge(history: DataFrame | None, source: DataFrame, key: str, tracked: Sequence[str],
               as_of, version_key: str, namespace: str, carried: Sequence[str] = (),
               expire_also: DataFrame | None = None, null_safe: bool = True) -> DataFrame:
    """Type 2 merge.

    ``source`` has one row per natural ``key`` with ``tracked`` (compared) and ``carried``
    (copied, e.g. the durable key) columns.  Current rows whose tracked values changed are closed
    (``expired_at = as_of``, flag expired) and a new current version starts at ``as_of``; new
    members get a first version; unchanged and absent members keep their rows.  ``expire_also``
    lists extra natural keys whose current row closes even though the source lacks them.  Version
    keys hash the natural key and ``effective_at``, so two versions never share one.
    """
    attrs = list(dict.fromkeys([*carried, *tracked]))
    cols = [version_key, *carried, key, *[c for c in tracked if c not in carried],
            "effective_at", "expired_at", "current_flag"]

    def fresh(key_value, values: dict) -> dict:
        """The columns of a version that starts now."""
        return {version_key: surrogate_key(namespace, key_value, timestamp_literal(as_of)),
                key: key_value, **values, "effective_at": timestamp_literal(as_of),
                "expired_at": timestamp_literal(OPEN_END), "current_flag": F.lit(CURRENT)}

    src = source.select(key, *attrs)
    if history is None:
        first = fresh(F.col(key), {c: F.col(c) for c in attrs})
        return src.select(*[first[c].alias(c) for c in cols])

    is_cur = F.col("current_flag") == CURRENT
    closed_before = history.where(~is_cur)
    current = history.where(is_cur)
    if expire_also is not None:
        # Joined before the source, whose full join leaves rows that lie by no key.
        extra = expire_also.select(F.col(key).alias("_x")).distinct()
        current = current.join(extra, F.col(key) == F.col("_x"), "left")
    s = src.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_s_{c}") for c in attrs],
                   F.lit(True).alias("_in_s"))
    j = current.join(s, F.col(key) == F.col("_k"), "full_outer")
    in_s = F.col("_in_s").isNotNull()
    in_h = F.col(version_key).isNotNull()
    changed = F.lit(False)
    for c in tracked:
        changed = changed | differs(F.col(f"_s_{c}"), F.col(c), null_safe)
    close = in_h & in_s & changed
    if expire_also is not None:
        close = close | (in_h & ~in_s & F.col("_x").isNotNull())
    kept = {c: F.col(c) for c in cols}
    kept["expired_at"] = F.when(close, timestamp_literal(as_of)).otherwise(F.col("expired_at"))
    kept["current_flag"] = F.when(close, F.lit(EXPIRED)).otherwise(F.col("current_flag"))
    opened = fresh(F.col("_k"), {c: F.col(f"_s_{c}") for c in attrs})
    # One row of the join gives the old version, the new one, or both.
    versions = F.array(*[
        F.when(present, F.struct(*[row[c].alias(c) for c in cols]))
        for present, row in ((in_h, kept), (in_s & (~in_h | changed), opened))])
    merged = j.select(F.inline(F.filter(versions, lambda v: v.isNotNull())))
    return closed_before.select(*cols).unionByName(merged)
