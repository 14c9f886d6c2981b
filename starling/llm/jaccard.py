"""Group near-duplicate documents with an exact Jaccard join on word shingles.

Two documents link when their sets of word n-grams overlap by at least a given share.  A linked
pair must share one of the first few members of both sets in a common order, rare members first,
so only those members are indexed.  Relations between sets keep the work far below all pairs:

* Documents with equal sets are one set.
* Index lists carry the position of the shared member in each set.  The position bounds the
  overlap, so whole stretches of a list are skipped.
* In every list, all sets are first compared with the set in which the shared member comes first,
  the one nearest to what the list has in common.  Sets linked to it share its answers: they are
  one group, whose inner pairs need no comparison.  Only pairs across groups remain, and of these
  only those that the positions allow are compared.
* Every set has a small bitmap that bounds how many members two sets share.  Whole sets are only
  fetched for the pairs that pass this bound, nearly all of which link.

Nothing is capped or sampled: every link between different groups is found.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.common import written
from starling.llm.components import components
from starling.llm.rolling import Hashes, Texts, byte_batches, mix, split_words

# Shingles are counted in 2**BUCKET_BITS hash buckets.
BUCKET_BITS = 21


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``width`` words in a row; with fewer words, one hash
    of them all; without words, nothing."""
    words = split_words(texts, lower=True)
    hashes = Hashes(words.hashes)
    n = len(words.hashes)
    rolled = hashes.of(slice(0, max(0, n - width + 1)), slice(width, n + 1)).view(np.int64)
    sets = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(rolled[a:b - width + 1]))
        else:
            sets.append(hashes.of(np.array([a]), np.array([b])).view(np.int64)[:b - a])
    return sets


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.uint64) >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def bucket_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How often sets hold a shingle of each hash bucket, over all documents.

    The table's size is fixed.  It only sets the order of the index, rare shingles first; results
    do not depend on it.
    """
    blocks = 64

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in it:
            for texts in byte_batches(batch.column(0)):
                found = _bucket(np.concatenate(shingle_sets(texts, width)))
                counts += np.bincount(found, minlength=len(counts))
        # Most tasks meet few shingles of a bucket, so their counts compress well.
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(blocks), pa.int32()),
             pa.array([zlib.compress(part.tobytes(), 1) for part in np.split(counts, blocks)])],
            ["block", "counts"])

    def added(group: pa.Table) -> pa.Table:
        total = np.zeros((1 << BUCKET_BITS) // blocks, np.int64)
        for part in group.column("counts"):
            total += np.frombuffer(zlib.decompress(part.as_buffer()), np.int64)
        return pa.table({"block": group.column("block").slice(0, 1),
                         "counts": pa.array([total.tobytes()])})

    schema = "block int, counts binary"
    parts = (docs.select("text").mapInArrow(batches, schema)
             .groupBy("block").applyInArrow(added, schema).collect())
    total = np.zeros((blocks, (1 << BUCKET_BITS) // blocks), np.int64)
    for part in parts:
        total[part.block] = np.frombuffer(part.counts, np.int64)
    return total.ravel()


def sketch(members: np.ndarray) -> bytes:
    """A bitmap that tells, for each hash bucket of a set, whether its members there are odd in
    number.  It has about as many bits as the set has members."""
    size = max(64, 1 << len(members).bit_length())
    odd = np.bincount(members & (size - 1), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of members that only one of two sketched sets has."""
    if len(a) < len(b):
        a, b = b, a
    x, size = int.from_bytes(a, "little"), len(a)
    while size > len(b):
        size //= 2
        x = (x >> 8 * size) ^ (x & (1 << 8 * size) - 1)
    return (x ^ int.from_bytes(b, "little")).bit_count()


def indexed_sets(docs: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """doc_id, set size, a 128-bit digest of the set, its sketch and its first members, rare ones
    first."""
    common = docs.sparkSession.sparkContext.broadcast(counts)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def first_members(members: np.ndarray) -> np.ndarray:
        n = len(members)
        order = np.lexsort((members, common.value[_bucket(members)]))
        return members[order[:n and n - -(-percent * n // 100) + 1]]

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for texts in byte_batches(batch.column(1)):
                sets = shingle_sets(texts, width)
                mixed = [mix(s.view(np.uint64)) for s in sets]
                first = [first_members(s) for s in sets]
                offsets = np.cumsum([0, *map(len, first)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(sets)),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(np.array([m.sum() for m in mixed], np.uint64).view(np.int64)),
                     pa.array(np.array([mix(m).sum() for m in mixed], np.uint64).view(np.int64)),
                     pa.array([sketch(s) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(first)))],
                    ["doc_id", "n_shingles", "digest", "digest2", "sketch", "first_members"])

    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {id_type}, n_shingles bigint, digest bigint, digest2 bigint, "
                 "sketch binary, first_members array<bigint>")


def _possible(percent: int, size: str, at: str, other_size: str, other_at: str) -> Column:
    """Whether sets whose first shared member has these positions can overlap enough."""
    return F.expr(f"({100 + percent} * least({size} - {at}, {other_size} - {other_at})"
                  f" >= {percent} * ({size} + {other_size}))")


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches leave room for enough overlap; no link is lost."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            near = [(100 + percent) * (n - least_difference(x, y)) >= 2 * percent * n
                    for n, x, y in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)),
                                       strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def side(name: str) -> DataFrame:
        return classes.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                              F.col("sketch").alias(f"sketch_{name}"))
    id_type = classes.schema["id"].dataType.simpleString()
    return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", F.expr("n_a + n_b"), "sketch_a", "sketch_b")
            .mapInArrow(batches, f"a {id_type}, b {id_type}"))


def _links(docs: DataFrame, classes: DataFrame, pairs: DataFrame, width: int,
           percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose whole sets overlap enough."""
    pairs = written(_likely(pairs, classes, percent), "pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for texts in byte_batches(batch.column(1)):
                sets = shingle_sets(texts, width)
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(sets)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))],
                    ["doc_id", "members"])

    sets = written(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
                   .mapInArrow(batches, f"doc_id {id_type}, members array<bigint>"), "sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("members").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where((100 + percent) * shared >= percent * (F.size("x") + F.size("y"))
                      ).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents link when 100 * shared shingles >= ``percent`` * all shingles of both.  The
    component is named by the smallest doc_id reachable by links.  Null texts and texts without
    words have no shingles, link with nothing and stand alone.  Rows that repeat a doc_id count
    as one document with the links of each; a null doc_id keeps a null component.  Columns other
    than doc_id and text are ignored.
    """
    docs = docs.select("doc_id", "text")
    all_sets = written(indexed_sets(docs, width, percent, bucket_counts(docs, width)), "index")
    key = ["digest", "digest2", "n_shingles"]
    classes = written(
        all_sets.where("doc_id is not null and n_shingles > 0").groupBy(*key)
        .agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch"),
             F.first("first_members").alias("first_members")),
        "classes")
    listed = classes.select("id", F.col("n_shingles").alias("n"),
                            F.posexplode("first_members").alias("at", "token"))
    # Most first members are in one set only; they go before anything else is looked up.
    shared = listed.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    listed = written(listed.join(shared.select("token"), "token", "left_semi"), "shared_members")
    heads = listed.groupBy("token").agg(F.min(F.struct("at", "n", "id")).alias("head"))
    lists = written(listed.join(heads, "token"), "lists")
    near = lists.where("id != head.id").where(_possible(percent, "n", "at", "head.n", "head.at"))
    links = written(_links(docs, classes, near.select(F.least("id", "head.id").alias("a"),
                                             F.greatest("id", "head.id").alias("b")),
                           width, percent), "links")
    groups = components(links)

    # What is left: pairs in one list but in different groups, neither the list's head.
    grouped = (lists.where("id != head.id")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("token", "id", "n", "at", F.coalesce("component", "id").alias("group")))
    per_group = grouped.groupBy("token", "group").agg(F.count("*").alias("n"))
    largest = (per_group.groupBy("token")
               .agg(F.max(F.struct("n", "group")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select("token", F.col("top.group").alias("top")))
    mixed = written(grouped.join(largest, "token"), "mixed_lists")
    few = mixed.where("group != top").select(
        "token", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "at", "group")])
    across = (mixed.join(few, "token").where("group != other_group")
              .where(_possible(percent, "n", "at", "other_n", "other_at"))
              .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")))
    links = links.union(_links(docs, classes, across, width, percent))
    names = components(links).withColumnRenamed("node", "id")
    named = classes.join(names, "id", "left").select(
        *key, F.coalesce("component", "id").alias("class_component"))
    return (all_sets.select("doc_id", *key).join(named, key, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id"))
                    .alias("component_id")))
