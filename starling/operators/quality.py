"""Data checks returned as tables rather than printed: counts, repeated keys, values outside a
domain, and declared constraints re-aimed as violation counts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def unexpected_values(df: DataFrame, col: str, allowed: Iterable[str]) -> DataFrame:
    """Distinct non-NULL values outside a domain, with the rows carrying each."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
            .groupBy(col).agg(F.count(F.lit(1)).alias("row_count")))


@dataclass(frozen=True)
class Constraint:
    """A declared constraint: kind is pk, unique, not_null, fk or max_length."""

    table: str
    kind: str
    columns: tuple[str, ...]
    parent: str | None = None
    parent_columns: tuple[str, ...] = ()
    length: int | None = None


def _orphans(tables: dict[str, DataFrame], c: Constraint) -> DataFrame:
    """Rows of a foreign key check whose non-NULL value the parent lacks."""
    df = tables[c.table]
    cols = list(c.columns)
    parent = tables[c.parent].select(
        *[F.col(p).alias(f"_p{i}") for i, p in enumerate(c.parent_columns)]).distinct()
    cond = [F.col(x) == F.col(f"_p{i}") for i, x in enumerate(cols)]
    notnull = F.lit(True)
    for x in cols:
        notnull = notnull & F.col(x).isNotNull()
    v = (df.where(notnull).join(parent, cond, "left_anti")
         .agg(F.count(F.lit(1)).alias("v")))
    return v.select(
        F.lit(c.table).alias("table_name"), F.lit(c.kind).alias("constraint_kind"),
        F.lit(",".join(cols)).alias("column_list"), F.col("v").cast("bigint").alias("violations"),
    )


def _row_checks(df: DataFrame, table: str, checks: list[tuple[int, Constraint]]) -> DataFrame:
    """not_null and max_length checks of one table, counted in a single pass over it."""
    aggs = []
    for i, c in checks:
        col = F.col(c.columns[0])
        cond = col.isNull() if c.kind == "not_null" else F.length(col) > c.length
        aggs.append(F.count_if(cond).alias(f"v{i}"))
    return _one_row_each(df.agg(*aggs), table, checks)


def _key_checks(df: DataFrame, table: str, checks: list[tuple[int, Constraint]]) -> DataFrame:
    """pk and unique checks of one table in a single pass: every row gives its key for each check,
    and all keys are counted together, combined before the shuffle."""
    def key(c: Constraint):
        parts = F.array(*[F.col(x).cast("string") for x in c.columns])
        return F.when(~F.exists(parts, lambda x: x.isNull()), parts)

    keys = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("check"), key(c).alias("key")) for i, c in checks])))
    counted = keys.groupBy("check", "key").agg(F.count(F.lit(1)).alias("n"))
    aggs = []
    for i, c in checks:
        # Rows without a key violate a primary key; a unique column may be NULL.
        missing = F.col("n") if c.kind == "pk" else F.lit(0)
        extra = F.when(F.col("key").isNull(), missing).otherwise(F.col("n") - 1)
        aggs.append(F.coalesce(F.sum(F.when(F.col("check") == i, extra)), F.lit(0)).alias(f"v{i}"))
    return _one_row_each(counted.agg(*aggs), table, checks)


def _one_row_each(counts: DataFrame, table: str, checks: list[tuple[int, Constraint]]
                  ) -> DataFrame:
    """The single row of counts v<ordinal> as one row for each check."""
    rows = [F.struct(F.lit(i).alias("ordinal"), F.lit(table).alias("table_name"),
                     F.lit(c.kind).alias("constraint_kind"),
                     F.lit(",".join(c.columns)).alias("column_list"),
                     F.col(f"v{i}").cast("bigint").alias("violations"))
            for i, c in checks]
    return counts.select(F.inline(F.array(*rows)))


def constraint_report(tables: dict[str, DataFrame], constraints: Sequence[Constraint]) -> DataFrame:
    """Violation count per constraint: pk counts NULL key rows plus rows beyond the first per key;
    unique likewise ignoring NULLs; not_null counts NULLs; fk counts non-NULL values absent from
    the parent; max_length counts longer values.  All key checks of a table share one scan of it,
    and so do its not_null and max_length checks."""
    parts = []
    shared: dict[tuple, list[tuple[int, Constraint]]] = {}
    count = {"pk": _key_checks, "unique": _key_checks, "not_null": _row_checks,
             "max_length": _row_checks}
    for i, c in enumerate(constraints):
        if c.kind == "fk":
            parts.append(_orphans(tables, c).select(F.lit(i).alias("ordinal"), "*"))
        elif c.kind in count:
            shared.setdefault((c.table, count[c.kind]), []).append((i, c))
        else:
            raise ValueError(f"unknown constraint kind {c.kind!r}")
    for (table, check), checks in shared.items():
        parts.append(check(tables[table], table, checks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("ordinal").drop("ordinal")
