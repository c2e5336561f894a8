"""Shared steps of the corpus operators: written stages, crowded groups, linked components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import run_dir, table_path


LINKS_PER_TASK = 1_000_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_hash_mod(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id as text, modulo ``modulus``: a stable split into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def split_crowded(entries: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """Divide the groups of ``key`` that hold over ``limit`` rows into tiles, losing no pair.

    A crowded group is dealt into parts of about ``limit`` rows, and each pair of parts
    (i, j) becomes a tile of its own. Adds ``tile`` (0 for an undivided group), ``part``
    and ``across``. Two rows of one (key, tile) are to be compared if ``across`` is false
    or their parts differ; over all tiles every pair is then compared exactly once.
    """
    crowded = (entries.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit)
               .select(key, F.ceil(F.col("_n") / limit).cast("int").alias("_parts")))
    dealt = entries.join(crowded, key, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(member, F.lit(7)), F.col("_parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    return (dealt.select("*", other.alias("_other"))
            .withColumn("tile", F.least("part", "_other") * F.col("_parts") + F.greatest("part", "_other"))
            .withColumn("across", F.col("part") != F.col("_other"))
            .drop("_parts", "_other"))


def whole_groups(chunks: Iterable[dict[str, np.ndarray]], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Regroup chunks of rows sorted by ``keys`` so that no group is cut between two chunks.

    Adds ``_group``, the number of the row's group within its chunk.
    """

    def numbered(rows):
        new = np.zeros(len(rows[keys[0]]), bool)
        for k in keys:
            new[1:] |= rows[k][1:] != rows[k][:-1]
        return rows | {"_group": np.cumsum(new)}

    rest = None
    for chunk in chunks:
        if not len(chunk[keys[0]]):
            continue
        rows = chunk if rest is None else {k: np.concatenate([rest[k], chunk[k]]) for k in chunk}
        group = numbered(rows)["_group"]
        cut = int(np.searchsorted(group, group[-1]))
        if cut:
            yield numbered({k: v[:cut] for k, v in rows.items()})
        rest = {k: v[cut:] for k, v in rows.items()}
    if rest is not None:
        yield numbered(rest)


def pairs_within(group: np.ndarray, order: np.ndarray | None = None,
                 width: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j, of rows with the same ``group``, one distance j - i at a time.

    With ``order``, ascending within each group, only pairs whose values differ by at most
    ``width`` are produced.
    """
    active, step = np.arange(len(group)), 1
    while True:
        active = active[active + step < len(group)]
        active = active[group[active + step] == group[active]]
        if order is not None:
            active = active[order[active + step] - order[active] <= width]
        if not len(active):
            return
        yield active, active + step
        step += 1


class Forest:
    """Union-find over the rows of one chunk that keeps only the links that join two trees."""

    def __init__(self, size: int):
        self.parent = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def _root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def add(self, i: np.ndarray, j: np.ndarray) -> None:
        open_ = self.parent[i] != self.parent[j]
        for a, b in zip(i[open_].tolist(), j[open_].tolist(), strict=True):
            x, y = self._root(a), self._root(b)
            if x != y:
                self.parent[max(x, y)] = min(x, y)
                self.links.append((a, b))
        if open_.any():
            while (up := self.parent[self.parent] != self.parent).any():
                self.parent[up] = self.parent[self.parent[up]]


def contracted(links: DataFrame) -> DataFrame:
    """The links (a, b) of each partition replaced by links to the smallest node of each of its trees."""

    def run(batches):
        parts = [(b.column("a").to_numpy(), b.column("b").to_numpy()) for b in batches]
        if parts:
            a, b = (np.concatenate(x) for x in zip(*parts, strict=True))
            nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
            forest = Forest(len(nodes))
            forest.add(at[:len(a)], at[len(a):])
            leaf = forest.parent != np.arange(len(nodes))
            yield pa.RecordBatch.from_pydict({"a": nodes[leaf], "b": nodes[forest.parent[leaf]]})

    return links.mapInArrow(run, "a long, b long")


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    ``links`` holds pairs (a, b) of longs. Each round contracts the links within tasks of at
    most ``LINKS_PER_TASK``; links that fit one task are then done. Otherwise large-star and
    small-star steps follow, and rounds repeat until nothing changes, about log(longest chain)
    times. Every round is written to the shared folder; a node with very many links is joined,
    never gathered in one row.
    """
    links = saved(links.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    before = None
    while True:
        # The count sizes the tasks; the sum of hashes tells whether the set of links changed.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        tasks = -(-now[0] // LINKS_PER_TASK)
        if tasks <= 1:
            links = saved(contracted(links.coalesce(1)), job)
            break
        if now == before:
            break
        before, links = now, saved(contracted(links.coalesce(tasks)), job)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.min("b").alias("m"))
                      .select("a", F.least("a", "m").alias("m")), job)
        large = saved(both.join(least, "a").where(F.col("b") > F.col("a"))
                      .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), job)
        least = saved(large.groupBy("a").agg(F.min("b").alias("m")), job)
        links = saved(large.join(least, "a").where(F.col("b") != F.col("m"))
                      .select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), job)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, job: str) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, drawn by a hash of their ids.

    The bound on the sample also bounds what is broadcast to find its texts.
    """
    drawn = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    texts = docs.select("doc_id", "text")
    return saved(texts.join(F.broadcast(drawn), "doc_id").select("text", "label"), job)
