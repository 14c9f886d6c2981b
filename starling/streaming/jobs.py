"""Streaming jobs: clean orders, daily order counts, review lines and the sale fact."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starling.plans import cleaning as C
from starling.plans import facts as X


def read_stream(spark: SparkSession, path: str, like: DataFrame | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or a single file) as a stream, files taken in name
    order; the schema is taken from a static read of the same path unless ``like`` gives it.

    A file stream needs a folder to watch, so the path is given as a one-name glob under its
    parent folder, which matches a single file as well as a folder of files."""
    schema = (like if like is not None else spark.read.parquet(path)).schema
    parent, _, name = path.rstrip("/").rpartition("/")
    r = spark.readStream.schema(schema).option("basePath", parent)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(f"{parent}/{name[:-1]}[{name[-1]}]")


def _run(writer, available_now: bool = True):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


def clean_orders_stream(raw: DataFrame, as_of) -> DataFrame:
    """Orders cleaned row by row, each distinct clean row emitted once across batches.  The
    de-duplication state holds one entry per distinct clean order, partitioned across the
    cluster."""
    return C.clean_orders_passed(raw, as_of).dropDuplicates()


def run_clean_orders(spark: SparkSession, source: str, sink: str, checkpoint: str, as_of,
                     files_per_batch: int | None = None, available_now: bool = True):
    """Stream raw orders into an append-only Parquet sink of clean orders."""
    clean = clean_orders_stream(read_stream(spark, source, files_per_batch=files_per_batch), as_of)
    w = (clean.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(w, available_now)


def daily_orders_stream(raw: DataFrame, as_of) -> DataFrame:
    """Per purchase day: distinct clean orders and delivered ones, updated as rows arrive."""
    clean = clean_orders_stream(raw, as_of)
    return clean.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered"))


def upsert_days(sink: str):
    """A batch writer that replaces the sink's partitions of the days in the batch (their full
    totals), so a replayed batch writes the same rows again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("purchase_date").parquet(sink))
    return write


def run_daily_orders(spark: SparkSession, source: str, sink: str, checkpoint: str, as_of,
                     files_per_batch: int | None = None, available_now: bool = True):
    """Maintain per-day counts of clean orders in a day-partitioned sink, late rows included."""
    days = daily_orders_stream(read_stream(spark, source, files_per_batch=files_per_batch), as_of)
    w = (days.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(upsert_days(sink)))
    return _run(w, available_now)


def read_days(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(
        F.col("purchase_date").cast("date"), F.col("orders").cast("bigint"),
        F.col("delivered").cast("bigint"))


def run_clean_review_lines(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True):
    """Stream review lines into an append-only sink of cleaned, non-empty lines."""
    lines = read_stream(spark, source, files_per_batch=files_per_batch)
    w = (C.clean_reviews(lines).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(w, available_now)


def write_sale_facts(sink: str, orders: DataFrame, payments: DataFrame,
                     customer_history: DataFrame, product_history: DataFrame, sellers: DataFrame,
                     sale_indicator: DataFrame):
    """A batch writer that joins arriving items to the static tables and writes the fact rows to
    the batch's own partition of the sink.

    A replayed batch overwrites its partition.  Repeated items are held back by the stream's state,
    so a batch costs the same however much the stream has written.  Only rows that other streams
    left in the sink are read, as after the loss of a checkpoint.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        rows = X.item_sale_fact(X.fact_base(batch, orders, payments, customer_history,
                                            product_history, sellers, sale_indicator))
        others = _sink_rows(spark, sink, rows.schema)
        if others is not None:
            rows = X.unseen_items(rows, others.where(F.col("stream") != stream))
        rows.write.mode("overwrite").parquet(f"{sink}/stream={stream}/batch={batch_id}")
    return write


def _sink_rows(spark: SparkSession, sink: str, schema: StructType) -> DataFrame | None:
    """All rows of a sale fact sink with their stream and batch; ``None`` before the first."""
    try:
        # The schema is given, since a stopped first write leaves a sink without data files.
        places = StructType().add("stream", "string").add("batch", "long")
        return spark.read.schema(StructType([*schema, *places])).parquet(sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_sale_facts(spark: SparkSession, sink: str) -> DataFrame:
    """The sale fact that streams have written to ``sink``."""
    return spark.read.parquet(sink).drop("stream", "batch")


def run_item_sale_fact(spark: SparkSession, items_source: str, sink: str, checkpoint: str,
                       static: dict[str, DataFrame], files_per_batch: int | None = None,
                       available_now: bool = True):
    """Stream staged order items into an append-only sale fact sink, each item once."""
    items = read_stream(spark, items_source, files_per_batch=files_per_batch)
    w = (items.dropDuplicates(list(X.FACT_GRAIN)).writeStream
         .option("checkpointLocation", checkpoint)
         .foreachBatch(write_sale_facts(
             sink, static["orders"], static["order_payments"],
             static["all_customer_dim"], static["all_product_dim"], static["seller_dim"],
             static["sale_indicator_dim"])))
    return _run(w, available_now)
