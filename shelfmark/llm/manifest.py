"""A Merkle manifest of a dataset: one root digest that vouches for every document.

Each language's documents are the leaves of a binary tree of SHA-256 digests, and the roots of
these trees, by language, are the leaves of one more. A document is checked against the root
with the few digests beside its way up, without the other documents.

Trees are cut into blocks, aligned subtrees of 2**BLOCK_LEVELS leaves at most. A block keeps
its nodes in van Emde Boas order: its upper half first, then each lower half, each laid out the
same way, so that a way up touches few neighbouring stretches whatever the size of a memory
page. The roots of the blocks are the leaves of the next level's blocks, so a tree of any size
is built in a few grouped passes, and no task holds more than one block.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.llm.common import saved

BLOCK_LEVELS = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(*values: Column) -> Column:
    """Lower-case hex SHA-256 of values that can't run into each other: each is its UTF-8 byte
    count, a colon and its text, or a dash for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def combined(*digests: str) -> str:
    """The digest of one or two nodes side by side."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


@lru_cache
def addresses(levels: int) -> list[int]:
    """The place of each node of a complete tree of ``levels`` levels in van Emde Boas order.

    Nodes are numbered from 1 at the root; the children of n are 2n and 2n + 1. Entry 0 is unused.
    """
    if levels == 1:
        return [0, 0]
    upper = levels // 2
    lower = levels - upper
    top, bottom = addresses(upper), addresses(lower)
    at = top + [0] * ((1 << levels) - len(top))
    for subtree in range(1 << upper):
        start = (1 << upper) - 1 + subtree * ((1 << lower) - 1)
        for depth in range(lower):
            first = ((1 << upper) + subtree) << depth
            for i in range(1 << depth):
                at[first + i] = start + bottom[(1 << depth) + i]
    return at


def subtree(leaves: list[str], height: int) -> tuple[str, bytes]:
    """(root, nodes) of up to 2**height leaves; ``nodes`` holds 32 bytes for each address."""
    at = addresses(height + 1)
    nodes = bytearray(32 * (len(at) - 1))
    row = leaves
    for depth in range(height, -1, -1):
        if depth < height:
            row = [combined(*row[i:i + 2]) for i in range(0, len(row), 2)]
        for i, node in enumerate(row, 1 << depth):
            nodes[32 * at[i]:32 * at[i] + 32] = bytes.fromhex(node)
    return row[0], bytes(nodes)


def siblings(nodes: bytes, count: int, height: int, leaf: int) -> list[str]:
    """The digests beside the way from a leaf to the root of its block, lowest first.

    A left-hand one begins with ``<``, a right-hand one with ``>``; a node without one gives ``""``.
    """
    at, path = addresses(height + 1), []
    for depth in range(height, 0, -1):
        beside = leaf ^ 1
        if beside < count:
            place = 32 * at[(1 << depth) + beside]
            path.append("<>"[beside > leaf] + nodes[place:place + 32].hex())
        else:
            path.append("")
        leaf, count = leaf >> 1, (count + 1) >> 1
    return path


@F.arrow_udf(T.StructType([T.StructField("root", T.StringType()), T.StructField("nodes", T.BinaryType())]))
def _subtrees(leaves: pa.Array, height: pa.Array) -> pa.Array:
    built = [subtree(digests, h) for digests, h in zip(leaves.to_pylist(), height.to_pylist(), strict=True)]
    roots, nodes = zip(*built, strict=True) if built else ((), ())
    return pa.StructArray.from_arrays([pa.array(roots, pa.string()), pa.array(nodes, pa.binary())], names=["root", "nodes"])


@F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _paths(nodes: pa.Array, count: pa.Array, height: pa.Array) -> pa.Array:
    return pa.array([[siblings(t, n, h, i) for i in range(n)] for t, n, h in
                     zip(nodes.to_pylist(), count.to_pylist(), height.to_pylist(), strict=True)],
                    pa.list_(pa.list_(pa.string())))


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` in their tree, from 0, and the tree's ``size``.

    The rows are sorted across tasks, so one tree may hold most of them.
    """
    keys = [tree, *order]
    placed = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("_at", F.monotonically_increasing_id())
                   .withColumn("_task", F.shiftright("_at", 33)), "manifest")
    runs = placed.groupBy(tree, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(tree)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.select(tree, "_task", (F.sum("_rows").over(before) - F.col("_rows") - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(whole).alias("size"))
    return (placed.join(runs, [tree, "_task"]).withColumn("position", F.col("_at") + F.col("_shift"))
            .drop("_at", "_task", "_shift"))


def with_proofs(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``leaves`` (with ``digest``) plus their tree's ``root`` and their ``path`` to it.

    ``tree`` names a column without nulls; ``order`` gives the order of a tree's leaves.
    """
    rows = (numbered(leaves, tree, order)
            .select(tree, "size", "position", "digest", F.struct(*leaves.columns).alias("leaf")))
    # Only the one block of a small tree ends where its leaves do; others go on to the next level.
    height = F.when(F.col("size") > 1 << BLOCK_LEVELS, BLOCK_LEVELS).when(F.col("size") == 1, 0).otherwise(
        F.length(F.bin(F.col("size") - 1)))
    levels = []
    while True:
        members = F.array_sort(F.collect_list(F.struct("position", *(c for c in ("digest", "leaf") if c in rows.columns))))
        blocks = rows.groupBy(tree, "size", F.shiftright("position", BLOCK_LEVELS).alias("block")).agg(
            members.alias("members"))
        blocks = blocks.withColumn("height", height)
        levels.append(saved(blocks.withColumn("built", _subtrees("members.digest", "height"))
                            .select(F.col(tree).alias("key"), "size", "block", "height", "members", "built.*"), "manifest"))
        if levels[-1].where("block > 0").isEmpty():
            break
        rows = levels[-1].where(F.col("size") > 1 << BLOCK_LEVELS).select(
            F.col("key").alias(tree), F.ceil(F.col("size") / (1 << BLOCK_LEVELS)).alias("size"),
            F.col("block").alias("position"), F.col("root").alias("digest"))
    above = None
    for blocks in reversed(levels):
        if above is None:
            blocks = blocks.withColumns({"top": F.col("root"), "rest": F.array().cast("array<string>")})
        else:
            blocks = (blocks.join(above, ["key", "block"], "left")
                      .withColumns({"top": F.coalesce("top", "root"), "rest": F.coalesce("rest", F.array())}))
        opened = blocks.select("key", "top", "rest", F.inline(F.arrays_zip(
            "members", _paths("nodes", F.size("members"), "height").alias("paths"))))
        path = F.concat("paths", "rest")
        above = opened.select("key", F.col("members.position").alias("block"), "top", path.alias("rest"))
    return opened.select("members.leaf.*", F.col("top").alias("root"), path.alias("path"))


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    def up(node, beside):
        other = F.substring(beside, 2, 64)
        return F.sha2(F.when(beside.startswith("<"), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(path, digest, up)


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, to compare proofs by."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.substring(p, 2, 64)), ""), 256)


def document_proofs(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """(doc_id, leaf, received, subroot, root, path) for each row of ``docs``.

    ``leaf`` is the digest of the row's ``FIELDS``; ``subroot`` is the root of its language's tree, in
    which leaves ascend by doc_id; ``root`` vouches for all. ``received`` is the digest of the row
    as somebody else holds it, by default the row's own: ``folded(received, path) = root`` tells
    whether both are equal. Nulls are values like any other, and a null language has a tree of its own,
    before the others. Rows that share a doc_id stand in the order of their digests. No rows
    give no rows.
    """
    leaf = digest_of(*(F.col(c) for c in FIELDS))
    # A prefix keeps the languages' order and leaves the empty text to null.
    leaves = saved(docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("language"), "doc_id",
                               leaf.alias("digest"), (leaf if received is None else received).alias("received")), "manifest")
    of_language = saved(with_proofs(leaves, "language", ["doc_id", "digest"]), "manifest")
    subroots = of_language.groupBy("language").agg(F.first("root").alias("digest"))
    of_all = with_proofs(subroots.withColumn("all", F.lit(0)), "all", ["language"]).select(
        "language", F.col("root").alias("whole"), F.col("path").alias("rest"))
    return of_language.join(of_all, "language").select(
        "doc_id", F.col("digest").alias("leaf"), "received", F.col("root").alias("subroot"),
        F.col("whole").alias("root"), F.concat("path", "rest").alias("path"))


def verified_documents(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Whether each document, as received, belongs to the manifest of ``docs``, with its proof's digest."""
    return (document_proofs(docs, received)
            .select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                    folded(F.col("received"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
