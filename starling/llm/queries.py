"""Each operator over a folder of tables, with the settings used in production.

The functions take a session and the folder that holds ``documents``, ``pages``, ``benchmark``,
``labels`` and ``embeddings``.  They turn the operators' findings into compact digests, so that two runs, or a run
and an independent implementation, can be compared row by row.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.codes import compress, with_group_error
from starling.llm.common import table
from starling.llm.decontaminate import find_benchmark_text
from starling.llm.html_text import extract_text
from starling.llm.jaccard import near_duplicates
from starling.llm.language import held_out, identify_language, language_profiles
from starling.llm.packing import pack
from starling.llm.passages import remove_repeated_passages
from starling.llm.pii import BASE_KINDS, find_pii
from starling.llm.quality import judge_quality
from starling.llm.simhash import similar_fingerprints
from starling.llm.substrings import remove_repeated_substrings
from starling.llm.toxicity import score_toxicity, train
from starling.llm.whitening import whiten


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return find_pii(table(spark, folder, "documents")).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into training sequences of 1024 tokens."""
    return pack(table(spark, folder, "documents"), tokenizer_file())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, with an empty line between its blocks."""
    return extract_text(table(spark, folder, "pages"), between="\n\n").withColumn(
        "n_chars", F.length("text").cast("bigint"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages of ten words, and whose."""
    found = find_benchmark_text(table(spark, folder, "documents"),
                                table(spark, folder, "benchmark"))
    hit = F.aggregate("runs", F.lit(0), lambda n, r: n + r["end"] - r["start"]).cast("bigint")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality statistics and verdict of every document."""
    return judge_quality(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is kept for testing."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is kept for testing."""
    docs = table(spark, folder, "documents")
    profiles = language_profiles(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, profiles).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), width=4, percent=85)


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 50 words that an earlier document has."""
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def unrepeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without strings of 100 bytes that occur earlier."""
    return remove_repeated_substrings(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 leading components, scaled to variance one."""
    return whiten(table(spark, folder, "embeddings"), count=32)


def similar_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits at most."""
    found = similar_fingerprints(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codebook numbers, with its error and that of its label."""
    codes, books = compress(table(spark, folder, "embeddings"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda x: F.lpad(F.hex(x), 2, "0")), "")
    return with_group_error(codes).select(
        "vec_id", F.lower(code).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
