"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint holds the majority bits of its shingle hashes. Two documents
are linked if their fingerprints differ in at most ``max_bits`` bits, and the groups
are the connected components of these links.

Finding all links without comparing everything: the 64 bits are cut into
``max_bits + 2`` blocks. At most ``max_bits`` of them can differ, so two linked
fingerprints agree on at least one pair of blocks, and each pair of blocks gives a
bucket key. Within a bucket every fingerprint carries its Hamming distances to fixed
reference fingerprints, the pivots. By the triangle inequality a pair whose distances to
any pivot differ by more than ``max_bits`` can't be linked and is discarded; the
survivors are verified on their bits. Equal fingerprints are one entry throughout, and
crowded buckets are divided into tiles.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import (Forest, connected_components, pairs_within, read, saved, split_crowded,
                                  whole_groups)

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = 16
BUCKET_ROWS = 4096


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
                if len(words) >= shingle_words else [b" ".join(words)])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[start:start + 65536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every row of ``docs``."""

    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            fps = pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), fps], names=["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def bucket_keys(fp: Column, max_bits: int) -> Column:
    """One key for each pair of the ``max_bits + 2`` blocks of the fingerprint's bits."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    return F.array(*(F.xxhash64(F.lit(k), fp.bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)))


def linked_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints of ``fps`` (distinct ``fp``) within ``max_bits``.

    Of the links found in one bucket only a spanning forest is returned.
    """
    pivots = np.random.default_rng(HASH_SEED).integers(0, 1 << 64, PIVOTS, np.uint64)

    def columns(batches):
        for b in batches:
            yield {c: b.column(c).to_numpy(zero_copy_only=False) for c in ("key", "tile", "fp", "part", "across")}

    def run(batches):
        for rows in whole_groups(columns(batches), ["key", "tile"]):
            sizes = np.bincount(rows["_group"])
            keep = np.flatnonzero(sizes[rows["_group"]] > 1)
            fp, group = rows["fp"][keep].view(np.uint64), rows["_group"][keep]
            table = np.bitwise_count(fp[:, None] ^ pivots).astype(np.int16)
            order = np.lexsort((table[:, 0], group))
            keep, fp, group, table = keep[order], fp[order], group[order], table[order]
            part, across = rows["part"][keep], rows["across"][keep]
            # A row stands in a divided group's tile once for each part it is compared with.
            forest = Forest(len(fp))
            for i, j in pairs_within(group, table[:, 0], max_bits):
                near = (np.abs(table[i] - table[j]).max(1) <= max_bits) & (~across[i] | (part[i] != part[j]))
                i, j = i[near], j[near]
                same = np.bitwise_count(fp[i] ^ fp[j]) <= max_bits
                forest.add(i[same], j[same])
            if forest.links:
                a, b = np.array(forest.links).T
                yield pa.RecordBatch.from_arrays([pa.array(fp[a].view(np.int64)), pa.array(fp[b].view(np.int64))],
                                                 names=["a", "b"])

    entries = fps.select("fp", F.explode(bucket_keys(F.col("fp"), max_bits)).alias("key"))
    tiles = split_crowded(entries, "key", "fp", BUCKET_ROWS).select("key", "tile", "fp", "part", "across")
    return (tiles.repartition("key", "tile").sortWithinPartitions("key", "tile")
            .mapInArrow(run, "a long, b long"))


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links. A null or empty text has
    fingerprint zero and is linked like any other. Rows with a null doc_id are grouped too
    but never name a group; a group of such rows alone has a null ``component_id``.
    Repeated rows each give a row.
    """
    marked = saved(fingerprints(docs, shingle_words), "simhash")
    distinct = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    components = saved(connected_components(linked_fingerprints(distinct, max_bits), "simhash"), "simhash")
    named = (components.join(distinct, components["node"] == distinct["fp"])
             .groupBy("component").agg(F.min("first_id").alias("component_id")))
    groups = saved(distinct.join(components, distinct["fp"] == components["node"], "left")
                   .join(saved(named, "simhash"), "component", "left")
                   .select("fp", F.coalesce("component_id", "first_id").alias("component_id")), "simhash")
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash_groups(read(spark, folder, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without all but the first document of each near-duplicate group.

    Rows that repeat the kept document's id and text count as one. Rows without a doc_id
    can't name a group and stay as they are. Texts move once, to meet the ids to keep: that table grows with
    the documents, so it is never broadcast, however small it is here.
    """
    kept = saved(simhash_groups(docs).where(F.col("doc_id") == F.col("component_id"))
                 .groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")), "simhash").hint("merge")
    single = docs.join(kept.where("rows = 1").select("doc_id"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("rows > 1").select("doc_id"), "doc_id", "left_semi")
    return (single.unionByName(repeated.dropDuplicates(["doc_id", "text"]))
            .unionByName(docs.where(F.col("doc_id").isNull())))
