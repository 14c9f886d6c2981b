"""Column-level table reshaping: typing to a schema, dropping and renaming, sorting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns to the target types and keep only the target columns, in its order, in
    one projection."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def drop_rename_columns(df: DataFrame, drop: Sequence[str] = (),
                        rename: dict[str, str] | None = None) -> DataFrame:
    """Remove unused columns and rename others."""
    return df.drop(*drop).withColumnsRenamed(rename or {})


def sort_rows(df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Global sort (range-partitioned); a column may carry ``.desc()``."""
    return df.orderBy(*by)


def computed_once(df: DataFrame) -> DataFrame:
    """Keep the columns computed so far below any later filter, so each is evaluated once per row.

    The optimizer pushes a filter beneath the projection that computes the columns it tests and
    substitutes their expressions, so a parse used by both the filter and the output runs two or
    more times per row.  Passing each row through a one-row ``inline`` generator stops that
    substitution: the projection runs once, the filter reads its results.  Cleaning orders (five
    parsed stamps tested by several rules) runs about twice as fast this way.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
