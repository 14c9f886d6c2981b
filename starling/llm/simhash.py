"""Group documents whose SimHash fingerprints differ in a few bits, with BK-trees.

A BK-tree hangs every fingerprint under another by their Hamming distance.  A search that stands at
distance d from a node only needs the children at distances from d - radius to d + radius, since
Hamming distance obeys the triangle inequality.

One tree over all fingerprints would neither fit a task nor prune much, so they are dealt into
shards first.  If fingerprints differ in at most ``radius`` bits and the bits are cut into
``radius`` + 1 runs, one run is equal in both: each fingerprint joins one shard for each run, named
by its bits there.  A shard that is still crowded is dealt again by the bits not yet fixed, for the
same reason without losing a link.  So every tree is small, however large the input or a group of
near copies, and all shards are searched in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import written
from starling.llm.components import components

BLANK = re.compile(rb"[ \t-\r]")
BITS = 64


def _cut(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """The text in runs of about ``size`` bytes that end between words."""
    at = 0
    while at < len(text):
        blank = BLANK.search(text, at + size)
        end = blank.start() if blank else len(text)
        yield text[at:end]
        at = end


def fingerprint(text: bytes, width: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included; zero without words.

    A bit is set where more than half of the shingles' hashes have it.  Texts with fewer than
    ``width`` words are one shingle.  A-Z are lower-cased; ASCII white space separates words.
    """
    from xxhash import xxh64_intdigest
    ones, n = np.zeros(BITS, np.int64), 0
    words: list[bytes] = []

    def count(shingles: Iterator[bytes]) -> int:
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        np.add(ones, bits.sum(axis=0, dtype=np.int64), out=ones)
        return len(hashes)

    for part in _cut(text):
        words = words[max(0, len(words) - width + 1):] + part.lower().split()
        n += count(map(b" ".join, zip(*(words[k:] for k in range(width)))))
    if not n and words:
        n = count(iter([b" ".join(words)]))
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """doc_id and fingerprint (a bigint with the same bits) of every document."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            texts = batch.column(1).cast(pa.large_string()).cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", width) for t in texts), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches,
                                                    f"doc_id {id_type}, fingerprint bigint")


def tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the same values as all pairs within ``radius`` do, found with a BK-tree.

    Each value is searched for in the tree of those before it, then added.  Of the links found
    only those that join two groups are returned, so there are fewer links than values.
    """
    root = values[0]
    children: dict[int, dict[int, int]] = {root: {}}
    leader = {root: root}

    def lead(x: int) -> int:
        while leader[x] != x:
            leader[x] = x = leader[leader[x]]
        return x

    links = []
    for value in values[1:]:
        leader[value] = value
        open_nodes = [root]
        while open_nodes:
            node = open_nodes.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius and (a := lead(node)) != (b := lead(value)):
                leader[b] = a
                links.append((node, value))
            open_nodes += [child for edge, child in children[node].items()
                           if abs(edge - distance) <= radius]
        node = root
        while (child := children[node].get((node ^ value).bit_count())) is not None:
            node = child
        children[node][(node ^ value).bit_count()] = value
        children[value] = {}
    return links


def runs_of(free: int, runs: int) -> list[int]:
    """Masks that cut the set bits of ``free`` into ``runs`` runs of nearly equal length."""
    bits = [1 << k for k in range(BITS) if free >> k & 1]
    return [sum(int(bit) for bit in part) for part in np.array_split(np.array(bits, object), runs)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def fingerprint_links(prints: DataFrame, radius: int, crowd: int = 1000) -> DataFrame:
    """Links (a, b) that join the distinct ``fingerprint`` values as all pairs within ``radius`` do.

    ``crowd`` is the size at which a shard is dealt again; it does not change what is joined.
    Larger shards must have enough free bits for all runs, so it is at least 2**(radius + 1).
    """
    if crowd < 1 << radius + 1:
        raise ValueError(f"shards of {crowd} fingerprints can't be dealt by {radius + 1} runs")
    def search(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            # Shifts of Python's endless integers need the bits without a sign.
            links = np.array([link for shard in batch.column(0) for link in tree_links(
                [x & (1 << BITS) - 1 for x in shard.as_py()], radius)],
                np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])],
                                             ["a", "b"])

    links = None
    crowded = prints.select("fingerprint",
                             F.col("fingerprint").bitwiseAND(F.lit(0)).alias("fixed"))
    masks = [0]
    while links is None or not crowded.isEmpty():
        # Every row meets the masks that extend its own: at most radius + 1 for each.
        wider = [(m, m | run) for m in masks for run in runs_of((1 << BITS) - 1 & ~m, radius + 1)]
        masks = sorted({w for _, w in wider})
        deal = prints.sparkSession.createDataFrame(
            [(_signed(m), _signed(w)) for m, w in wider], "fixed bigint, wider bigint")
        dealt = crowded.join(F.broadcast(deal), "fixed").select(
            "fingerprint", F.col("wider").alias("fixed"),
            F.col("fingerprint").bitwiseAND(F.col("wider")).alias("bits")).distinct()
        sizes = dealt.groupBy("fixed", "bits").agg(F.count("*").alias("n")).where("n > 1")
        shards = written(dealt.join(sizes, ["fixed", "bits"]), "shards")
        found = written(
            shards.where(F.col("n") <= crowd).groupBy("fixed", "bits")
            .agg(F.sort_array(F.collect_list("fingerprint")).alias("values"))
            .select("values").mapInArrow(search, "a bigint, b bigint"), "fingerprint_links")
        links = found if links is None else links.union(found)
        crowded = shards.where(F.col("n") > crowd).select("fingerprint", "fixed")
    return links


def similar_fingerprints(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Fingerprints link when they differ in at most ``radius`` bits; the component is named by the
    smallest doc_id reachable by links.  Texts without words (null ones too) have fingerprint zero
    and link like any other.  Repeated rows return each; a null doc_id gives a null component if
    nothing else is in it.  An empty table gives no rows.  Columns other than doc_id and text are
    ignored.
    """
    prints = written(fingerprints(docs, width), "fingerprints")
    classes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "classes")
    groups = components(fingerprint_links(classes, radius)).withColumnRenamed(
        "node", "fingerprint")
    grouped = classes.join(groups, "fingerprint", "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("component"))
    names = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
