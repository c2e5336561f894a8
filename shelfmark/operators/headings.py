"""Groups of headings that differ only by small slips.

Two headings of at least ``SHORT`` characters are variants at an edit distance of 1, and of at least ``LONG``
at 2, if their digits agree. To find all such pairs without comparing everything, a heading is cut into one part
more than the edits allowed: at least one part then stands unchanged in the other heading, moved by
no more than that number of characters. Headings meet on such a part, the digits and the length, and the
exact distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.sinks import write_stage

SHORT, LONG = 8, 16


def _part_keys(edits: int, moves: range) -> Column:
    """A key for each part of a heading and each of ``moves``: the part as a heading longer by one move would have it,
    taken as far from its place as another move says."""
    cases = F.array(*(F.struct(F.lit(part).alias("part"), F.lit(longer).alias("longer"), F.lit(by).alias("by"))
                      for part in range(edits + 1) for longer in moves for by in moves))

    def key(case):
        length = F.col("size") + case["longer"]
        begin, end = (F.floor(length * (case["part"] + i) / (edits + 1)).cast("int") for i in (0, 1))
        return F.xxhash64(length, case["part"], F.substr("heading", F.greatest(begin + 1 + case["by"], F.lit(1)), end - begin), "digits")

    return F.array_distinct(F.transform(cases, key))


def near_pairs(headings: DataFrame, edits: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``heading`` values within ``edits`` of each other and with the same digits."""
    digits = F.regexp_replace("heading", "[^0-9]", "")
    rows = headings.select("heading", digits.alias("digits"), F.length("heading").alias("size"))
    left = rows.select(F.col("heading").alias("a"), F.explode(_part_keys(edits, range(1))).alias("key"))
    right = rows.select(F.col("heading").alias("b"), F.explode(_part_keys(edits, range(-edits, edits + 1))).alias("key"))
    # Headings that are only near in one part are dropped where they meet, before pairs are made distinct.
    near = left.join(right.hint("merge"), "key").where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", edits) >= 0)
                                         & (F.regexp_replace("a", "[^0-9]", "") == F.regexp_replace("b", "[^0-9]", "")))
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def linked_groups(pairs: DataFrame, stage: str) -> DataFrame:
    """(node, first): the first node, in order, of each node's group of linked ones.

    Each round takes the least name among a node's neighbours, then that name's own, so names travel ever
    farther and long chains need few rounds. Rounds are written under ``stage``. Their joins are all shuffled: a
    table small enough to be sent to every task would pass through the driver, once a round.
    """
    links = write_stage(pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))), f"{stage}/links")
    names = write_stage(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("first")), f"{stage}/0")
    for n in range(1, 1000):
        around = links.join(names.hint("merge"), F.col("b") == F.col("node")).groupBy("a").agg(F.min("first").alias("near"))
        nearer = names.join(around.hint("merge"), F.col("node") == F.col("a")).select("node", "first", F.least("first", "near").alias("next"))
        step = names.select(F.col("node").alias("next"), F.col("first").alias("farther"))
        new = write_stage(nearer.join(step.hint("merge"), "next").select("node", F.least("next", "farther").alias("first"),
                                                           (F.col("first") != F.least("next", "farther")).alias("changed")), f"{stage}/{n}")
        if new.where("changed").isEmpty():
            return new.select("node", "first")
        names = new.select("node", "first")
    raise RuntimeError("groups did not settle")


def heading_variants(headings: DataFrame, stage: str) -> DataFrame:
    """(heading, records, preferred) for each heading that has a variant.

    ``headings`` holds each heading once, with its number of records. Variants of variants are one group, and its
    most used heading is preferred, ties to the first in order.
    """
    size = F.length("heading")
    # From LONG on, one edit is covered by two; below, one of a pair may just reach LONG.
    pairs = near_pairs(headings.where(size.between(SHORT, LONG)), 1).unionByName(near_pairs(headings.where(size >= LONG), 2)).distinct()
    groups = linked_groups(pairs, stage).join(headings.hint("merge"), F.col("node") == F.col("heading")).select("first", "heading", "records")
    best = groups.groupBy("first").agg(F.min(F.struct((-F.col("records")).alias("n"), "heading"))["heading"].alias("preferred"))
    return groups.join(best.hint("merge"), "first").select("heading", "records", "preferred")
