"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

The signs of a vector's products with random hyperplanes form a key; vectors at a small angle
often share it. Several tables of independent keys make a miss unlikely: the number of
tables follows from ``MISS``, the chance to overlook a pair right at the threshold. Every pair
that shares a key is verified by its exact cosine, and is counted only in the first table where
it meets, so link counts need no list of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import (Forest, connected_components, pairs_within, read, saved, split_crowded,
                                  whole_groups)

THRESHOLD = 0.95
MISS = 1e-4
BUCKET_ROWS = 2048
SEED = 11


def table_plan(vectors: int, threshold: float = THRESHOLD, miss: float = MISS) -> tuple[int, int]:
    """(bits per key, tables): keys grow with the logarithm of the data, so buckets stay small."""
    bits = max(8, math.ceil(math.log2(max(vectors, 1))) - 3)
    share = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log1p(-share))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: components that are all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class HashTables:
    def __init__(self, size: int, bits: int, tables: int):
        self.planes = np.random.default_rng([SEED, size]).standard_normal((size, bits * tables))
        self.bits, self.tables = bits, tables

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """One integer per vector and table."""
        signs = (unit @ self.planes > 0).reshape(len(unit), self.tables, self.bits)
        return signs @ (1 << np.arange(self.bits, dtype=np.int64))


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that very large or small components don't overflow or vanish.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _rows(column: pa.Array) -> list[np.ndarray]:
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy()
    return np.split(flat, np.cumsum(ends)[:-1]) if len(ends) else []


def bucket_entries(distinct: DataFrame, bits: int, tables: int) -> DataFrame:
    """(key, bucket, node) for each distinct vector and table."""

    def run(batches):
        known: dict[int, HashTables] = {}
        for batch in batches:
            nodes, vectors = batch.column("node").to_numpy(), _rows(batch.column("vector"))
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                hashes = known.setdefault(int(size), HashTables(int(size), bits, tables))
                keys = hashes.keys(_unit(np.array([vectors[k] for k in at])))
                number = np.broadcast_to(np.arange(tables), keys.shape)
                yield pa.RecordBatch.from_pydict({
                    "size": np.full(keys.size, size, np.int32), "table": number.ravel().astype(np.int32),
                    "bucket": keys.ravel(), "node": np.repeat(nodes[at], tables)})

    return (distinct.select("node", "vector").mapInArrow(run, "size int, table int, bucket long, node long")
            .select(F.xxhash64("size", "table", "bucket").alias("key"), "table", "node"))


def verified_links(distinct: DataFrame, bits: int, tables: int, threshold: float) -> DataFrame:
    """(a, b, links): links that connect what is near, and with b null, partial link counts of a.

    ``distinct`` holds each vector once: node, vector and its number of copies.
    """

    def columns(batches):
        for b in batches:
            vectors = np.empty(b.num_rows, object)
            vectors[:] = _rows(b.column("vector"))
            yield {c: b.column(c).to_numpy(zero_copy_only=False)
                   for c in ("key", "tile", "table", "node", "part", "across", "copies")} | {"vector": vectors}

    def compare(rows, hashes):
        unit = _unit(np.stack(rows["vector"]))
        keys, table = hashes.keys(unit), rows["table"]
        forest, links = Forest(len(unit)), np.zeros(len(unit), np.int64)
        for all_i, all_j in pairs_within(rows["_group"]):
            for at in range(0, len(all_i), 65536):
                i, j = all_i[at:at + 65536], all_j[at:at + 65536]
                near = (np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold) & (
                    ~rows["across"][i] | (rows["part"][i] != rows["part"][j]))
                i, j = i[near], j[near]
                # Only the first table in which a pair meets counts it.
                first = (keys[i] == keys[j]).argmax(1) == table[i]
                i, j = i[first], j[first]
                np.add.at(links, i, rows["copies"][j])
                np.add.at(links, j, rows["copies"][i])
                forest.add(i, j)
        return forest.links, links

    def run(batches):
        known: dict[int, HashTables] = {}
        for rows in whole_groups(columns(batches), ["key", "tile"]):
            sizes = np.bincount(rows["_group"])
            lengths = np.array([len(v) for v in rows["vector"]])
            for size in np.unique(lengths):
                keep = (sizes[rows["_group"]] > 1) & (lengths == size)
                part = {k: v[keep] for k, v in rows.items()}
                if not keep.any():
                    continue
                found, links = compare(part, known.setdefault(int(size), HashTables(int(size), bits, tables)))
                node, some = part["node"], np.flatnonzero(links)
                a, b = np.array(found, int).reshape(-1, 2).T
                yield pa.RecordBatch.from_pydict({
                    "a": pa.array(np.concatenate([node[a], node[some]]), pa.int64()),
                    "b": pa.array([*node[b].tolist(), *[None] * len(some)], pa.int64()),
                    "links": pa.array(np.concatenate([np.zeros(len(a), np.int64), links[some]]), pa.int64())})

    tiles = split_crowded(bucket_entries(distinct, bits, tables), "key", "node", BUCKET_ROWS)
    return (tiles.join(distinct, "node").select("key", "tile", "table", "node", "part", "across", "copies", "vector")
            .repartition("key", "tile").sortWithinPartitions("key", "tile")
            .mapInArrow(run, "a long, b long, links long"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, miss: float = MISS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    Vectors that are null, zero or hold null or non-finite components link with nothing, and so
    do vectors of different lengths. Each row counts as a vector of its own, also where rows
    repeat. Rows without a vec_id are linked and counted but never name a component.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    # Adding zero turns -0.0 into 0.0, so that equal vectors are equal keys.
    good = rows.where(usable(F.col("vector"))).withColumn("vector", F.transform("vector", lambda x: x + 0.0))
    distinct = saved(good.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                     .withColumn("node", F.monotonically_increasing_id()), "embeddings")
    found = saved(verified_links(distinct, *table_plan(distinct.count(), threshold, miss), threshold), "embeddings")
    components = saved(connected_components(found.where("b is not null").select("a", "b"), "embeddings"), "embeddings")
    named = saved(components.join(distinct.select("node", "first_id"), "node").groupBy("component")
                  .agg(F.min("first_id").alias("component_id")), "embeddings")
    counts = saved(found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")),
                   "embeddings")
    groups = saved(distinct.join(counts, "node", "left").join(components, "node", "left")
                   .join(named, "component", "left")
                   .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component_id", "first_id").alias("component_id")), "embeddings")
    linked = good.join(groups, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable(F.col("vector"))).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                       F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))
