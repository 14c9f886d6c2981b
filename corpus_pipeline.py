"""Turn a raw text corpus into packed training sequences.

The stages reject poor texts, keep one document of each group of near duplicates, drop documents
that hold benchmark passages, mask personal data and pack what is left.  Each stage reads what the
one before has written, so a lost executor costs at most the stage in progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import table, written
from starling.llm.decontaminate import find_benchmark_text
from starling.llm.jaccard import near_duplicates
from starling.llm.packing import pack
from starling.llm.pii import mask_pii
from starling.llm.quality import judge_quality
from starling.llm.queries import tokenizer_file


def _whole_rows(docs: DataFrame) -> DataFrame:
    """The documents with the whole row as their id, so that it passes through an operator."""
    return docs.select(F.struct("*").alias("doc_id"), "text")


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules; null and empty texts do not.

    The verdicts are written first: a filter on them would otherwise repeat all their work for
    each of its parts.
    """
    rows = docs.select(F.struct("*").alias("doc_id"), "text", "lang")
    judged = written(judge_quality(rows).select("doc_id", "kept"), "judged")
    return judged.where("kept").select("doc_id.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are near duplicates, the one with the smallest doc_id."""
    others = near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without any passage of the benchmark."""
    found = find_benchmark_text(_whole_rows(docs), table(spark, folder, "benchmark"))
    return found.where(F.size("runs") == 0).select("doc_id.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return mask_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    return pack(docs, tokenizer_file())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", reject_poor_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
