"""Append-only tables: every load adds its own rows, and readers see finished loads only.

A load writes a folder of its own under the table's location and is then entered in the log of
loads, as its last step.  Rows of a load that stopped early are in no logged folder, so they never
show, and the load can simply run again.  No file is rewritten or deleted, whatever the size of the
table.  Loads of one table must not overlap.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starling.functions.parse import timestamp_literal
from starling.schemas import TableSpec

LOG_COLUMNS = ("load int, folder string, as_of timestamp_ntz, "
               "rewritten map<string,array<int>>")


def finished_loads(spark: SparkSession, location: str) -> list[Row]:
    """The log of finished loads in order (one small row each); empty before the first load."""
    try:
        log = spark.read.schema(LOG_COLUMNS).parquet(f"{location}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return log.orderBy("load").collect()


def enter_load(spark: SparkSession, location: str, number: int, folder: str, as_of=None,
               rewritten: dict[str, list[int]] | None = None) -> None:
    """Make a load visible: the one small file that this writes appears at once or not at all.

    ``rewritten`` names the buckets that the load wrote of tables kept in buckets.
    """
    stamp = timestamp_literal(as_of) if as_of else F.lit(None).cast("timestamp_ntz")
    buckets = spark.createDataFrame([(rewritten or {},)], "rewritten map<string,array<int>>")
    entry = buckets.coalesce(1).select(
        F.lit(number).cast("int").alias("load"), F.lit(folder).alias("folder"),
        stamp.alias("as_of"), "rewritten")
    entry.write.mode("append").parquet(f"{location}/log")


@dataclass(frozen=True)
class AppendTable:
    """The append-only table at ``location`` with the columns that ``spec`` declares."""

    spark: SparkSession
    location: str
    spec: TableSpec

    def rows(self) -> DataFrame:
        """The rows of all finished loads, each with the number of its ``load``."""
        schema = ", ".join(f"`{name}` {kind}" for name, kind in (*self.spec.columns, ("load", "int")))
        folders = [f"{self.location}/data/load={x.load}/{x.folder}"
                   for x in finished_loads(self.spark, self.location)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.location}/data")
                .parquet(*folders))

    def append(self, new: DataFrame, as_of=None) -> int:
        """Add the rows of ``new`` as one load and return its number.

        Columns are matched by name.  Declared columns that ``new`` lacks take their defaults, or
        NULL; columns that are not declared are refused.
        """
        unknown = set(new.columns) - {name for name, _ in self.spec.columns}
        if unknown:
            raise ValueError(f"{self.spec.name} has no columns {sorted(unknown)}")
        columns = [(F.col(name) if name in new.columns
                    else F.expr(self.spec.defaults.get(name, "NULL"))).cast(kind).alias(name)
                   for name, kind in self.spec.columns]
        loads = finished_loads(self.spark, self.location)
        number, folder = (loads[-1].load if loads else 0) + 1, uuid.uuid4().hex
        new.select(*columns).write.parquet(f"{self.location}/data/load={number}/{folder}")
        enter_load(self.spark, self.location, number, folder, as_of)
        return number

    def append_unseen(self, new: DataFrame, key: Sequence[str] | None = None, as_of=None) -> int:
        """Add the rows whose ``key`` (default: the primary key) the table does not hold yet.

        Only the key columns of the table are read.
        """
        key = list(key or self.spec.primary_key)
        return self.append(new.join(self.rows().select(*key), key, "left_anti"), as_of)
