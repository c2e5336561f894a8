"""Documents that repeat test questions or answers.

Words are runs of digits, ASCII letters (case ignored) and non-ASCII characters. A document
repeats an item where ``window`` consecutive words of the item occur in it; an item with
fewer words must occur whole.

One Aho-Corasick automaton holds the items, and each text is scanned once. It isn't given
every window: any ``window`` consecutive words contain a whole block of the item's words
that starts at a multiple of ``(window + 1) // 2``, so the automaton holds these blocks,
about as many bytes as the items themselves, and each block found is extended by comparing
the words around it.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import read

WINDOW = 13
MAX_ITEM_BYTES = 64 << 20
RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"

_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class ItemMatcher:
    """Finds the words of a text that lie in an occurrence of a window of some item."""

    def __init__(self, items: tuple[tuple[str | None, bytes], ...], window: int):
        self.window, self.ids, self.words = window, [i for i, _ in items], [words_of(t) for _, t in items]
        step, places = (window + 1) // 2, defaultdict(list)
        for n, words in enumerate(self.words):
            size = step if len(words) >= window else len(words)
            for p in range(0, len(words) - size + 1, step) if size else ():
                places[tuple(words[p:p + size])].append((n, p))
        self.automaton = ahocorasick.Automaton()
        for block, found in places.items():
            # Latin-1 maps each byte to one character.
            self.automaton.add_word(b" ".join((b"", *block, b"")).decode("latin-1"), (len(block), found))
        self.automaton.make_automaton()

    def scan(self, text: bytes | None) -> tuple[int, int, list[str], list[dict]]:
        words = words_of(text)
        if not words or not len(self.automaton):
            return len(words), 0, [], []
        line = b" ".join((b"", *words, b""))
        gaps, runs, items = None, [], set()
        for end, (size, places) in self.automaton.iter(line.decode("latin-1")):
            if gaps is None:
                gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
            at = int(np.searchsorted(gaps, end)) - size
            for n, p in places:
                item = self.words[n]
                need = min(self.window, len(item)) - size
                left = right = 0
                while left < min(need, p, at) and item[p - left - 1] == words[at - left - 1]:
                    left += 1
                while (right < min(need, len(item) - p - size, len(words) - at - size)
                       and item[p + size + right] == words[at + size + right]):
                    right += 1
                if left + right >= need:
                    items.add(self.ids[n])
                    runs.append((at - left, at + size + right))
        if not runs:
            return len(words), 0, [], []
        edge = np.zeros(len(words) + 2, np.int64)
        np.add.at(edge, np.array(runs)[:, 0] + 1, 1)
        np.add.at(edge, np.array(runs)[:, 1] + 1, -1)
        hit = np.cumsum(edge) > 0
        return len(words), int(hit.sum()), sorted(i for i in items if i is not None), original_spans(text, hit)


def original_spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Runs of hit words as code-point offsets into the text as it was given.

    ``hit`` has one entry before and one after those of the words.
    """
    inside = np.frombuffer(b" " + text.translate(_WORD_BYTES) + b" ", np.uint8) != 0x20
    first, last = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
    starts, ends = np.flatnonzero(~hit[:-1] & hit[1:]), np.flatnonzero(hit[:-1] & ~hit[1:]) - 1
    points = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
    return [{"start": int(points[first[a]]), "end": int(points[last[b]])} for a, b in zip(starts, ends, strict=True)]


@lru_cache(maxsize=1)
def _matcher(items: tuple[tuple[str | None, bytes], ...], window: int) -> ItemMatcher:
    return ItemMatcher(items, window)


def benchmark_overlap(text: Column, benchmark: DataFrame, window: int = WINDOW) -> Column:
    """For each text a struct of its words, hit words, items found and hit spans.

    ``benchmark`` (item_id, text) is a fixed test set and goes to every task whole, so its
    texts may hold ``MAX_ITEM_BYTES`` at most; a larger set raises ValueError. Items without
    words match nothing; one with a null item_id counts for the words but isn't listed.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes; split it into sets of {MAX_ITEM_BYTES} at most")
    known = tuple(sorted({(r[0], bytes(r[1])) for r in items.collect()}, key=lambda r: (r[0] or "", r[1])))

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        matcher = _matcher(known, window)
        fields = ("n_words", "n_hit", "items", "spans")
        found = [dict(zip(fields, matcher.scan(t), strict=True)) for t in texts.to_pylist()]
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                                          ("items", pa.list_(pa.string())), ("spans", spans)]))

    return scan.asNondeterministic()(text.cast("binary"))


def is_contaminated(overlap: Column) -> Column:
    """At least one word in twenty lies in a repeated window."""
    return (overlap["n_hit"] > 0) & (20 * overlap["n_hit"] >= overlap["n_words"])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats the benchmark, and which items."""
    found = read(spark, folder, "documents").select(
        "doc_id", benchmark_overlap(F.col("text"), read(spark, folder, "benchmark")).alias("o"))
    return found.select("doc_id", "o.n_words", "o.n_hit", F.size("o.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("o.items", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("o")).alias("contaminated"), "o.spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat the benchmark. A null text has no words and stays."""
    return docs.where(~is_contaminated(benchmark_overlap(F.col("text"), benchmark)))
