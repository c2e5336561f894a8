"""Removal of passages that another document has already: every byte covered by a repeated string.

A string of ``LENGTH`` bytes is repeated in a document if it also starts in a document with a
smaller id. Comparing the strings at every byte of a corpus would shuffle many times its size, so
they are narrowed down first, without losing any. Whole copies of a smaller document's text go at once;
for the other texts:

1. Each string's key is the least hash among the short strings inside it. Neighbouring
   strings mostly share their key, so a text has few keys, and equal strings have equal keys.
2. Keys seen in two documents or more set bits in a table that grows with their number. For this, each task
   sends its keys sorted and packed, a few bytes for each.
3. Only passages whose keys are set there are sent on, grouped by key. A passage that a task has met
   in a smaller document is repeated as a whole, so however common it is, each task sends it about
   once. Common text also has edges, which share a key but run on differently in each document:
   passages of crowded keys are sent string by string, each grouped by its own hash.
4. In each group the strings at all bytes are sorted, and each is traced to the smallest document
   that holds it.
5. The repeated stretches return to their texts and are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import read, saved, whole_groups

LENGTH = 50
SHORT = 20
#: The table of repeated keys has 8 bits or more for each, up to 2**TABLE_BITS in all, 128 MB; beyond that, more
#: passages are compared than needed, with the same results.
TABLE_BITS = 30
#: Keys are compared by page, a page at a time; 2**PAGE_BITS pages.
PAGE_BITS = 16
PACK_KEYS = 4_000_000
PACK_ROWS = 20_000
#: Of a key's texts in one task, the first two are counted and then one in COUNT_EACH. Keys with a count over
#: CROWDED are crowded, so a group of any other key has at most COUNT_EACH * CROWDED texts.
COUNT_EACH = 16
CROWDED = 200
#: Passages that a task remembers, to send them once.
REMEMBERED = 200_000
#: Texts known to have whole copies, those with the most bytes first; copies of others are found by their passages.
COPIED = 1_000_000

_RNG = np.random.default_rng(50)
_BYTE = _RNG.integers(1, 1 << 63, 256, np.uint64)
_BASE = int(_RNG.integers(1, 1 << 62)) * 2 + 1
_BACK = pow(_BASE, -1, 1 << 64)


class Rolling:
    """Polynomial hashes of all strings of a given length in a text."""

    powers = inverse = np.ones(1, np.uint64)

    def __init__(self, text: bytes):
        if len(text) >= len(Rolling.powers):
            size = 2 * len(text) + 1
            Rolling.powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)])
            Rolling.inverse = np.cumprod(np.r_[np.uint64(1), np.full(size, _BACK, np.uint64)])
        values = _BYTE[np.frombuffer(text, np.uint8)] * Rolling.powers[:len(text)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])

    def hashes(self, length: int) -> np.ndarray:
        out = (self.sums[length:] - self.sums[:-length]) * Rolling.inverse[:len(self.sums) - length]
        out ^= out >> np.uint64(31)
        out *= np.uint64(0x9E3779B97F4A7C15)
        return out ^ (out >> np.uint64(29))


def passages(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first, last) of each run of strings with one key, by their starts; a text has ``LENGTH`` bytes at least."""
    least, width = Rolling(text).hashes(SHORT), LENGTH - SHORT + 1
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return least[first], first, np.r_[first[1:] - 1, len(least) - 1]


def _texts(docs: DataFrame) -> DataFrame:
    # ``copy`` tells rows apart that share a doc_id but not their text.
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("copy"), text.alias("text"))


def copied_texts(texts: DataFrame) -> DataFrame:
    """(copy, first): the smallest document of each text that several documents have."""
    found = texts.groupBy("copy").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                      F.sum(F.length("text")).alias("n_bytes"))
    return found.where("first < last").orderBy(F.desc("n_bytes"), "copy").limit(COPIED).select("copy", "first")


def packed_keys(keys: list[np.ndarray]) -> pa.RecordBatch:
    """The distinct keys of several texts by page, 4 bytes each; a key of several texts stands there by its count."""
    # Keys are minima, so only their lower bits are spread evenly.
    key = np.sort(np.concatenate(keys) & np.uint64((1 << 32 + PAGE_BITS) - 1))
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    nth = np.arange(len(key)) - np.repeat(new, np.diff(np.r_[new, len(key)]))
    key = key[(nth < 2) | (nth % COUNT_EACH == 0)]
    page = (key >> np.uint64(32)).astype(np.int32)
    first = np.flatnonzero(np.r_[True, page[1:] != page[:-1]])
    lists = pa.ListArray.from_arrays(pa.array(np.r_[first, len(key)], pa.int32()), pa.array(key.astype(np.uint32).view(np.int32)))
    return pa.RecordBatch.from_arrays([pa.array(page[first]), lists], names=["page", "keys"])


def repeated_key_table(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two bits for each key that occurs in two rows or more, packed eight to a byte; and the crowded keys, sorted."""

    def keys(batches):
        held, size = [], 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                held.append(np.unique(passages(text)[0]))
                size += len(held[-1])
                if size > PACK_KEYS:
                    yield packed_keys(held)
                    held, size = [], 0
        if held:
            yield packed_keys(held)

    def flat(batches):
        for batch in batches:
            lists = batch.column("keys")
            yield {"page": np.repeat(batch.column("page").to_numpy(), lists.value_lengths().to_numpy()),
                   "key": lists.flatten().to_numpy().view(np.uint32)}

    def pages(batches):
        for rows in whole_groups(flat(batches), ["page"]):
            key = np.sort(rows["page"].astype(np.uint64) << np.uint64(32) | rows["key"])
            crowded = np.unique(key[CROWDED:][key[CROWDED:] == key[:-CROWDED]])
            key = np.unique(key[1:][key[1:] == key[:-1]])
            page, at, count = np.unique((key >> np.uint64(32)).astype(np.int32), return_inverse=True, return_counts=True)
            slots = 1 << min(TABLE_BITS - PAGE_BITS, int(8 * count.max(initial=1) - 1).bit_length())
            bits = np.zeros((len(page), slots), bool)
            for slot in page_slots(key, slots):
                bits[at, slot] = True
            of_page = np.split(crowded, np.searchsorted(crowded, page[1:].astype(np.uint64) << np.uint64(32)))
            yield pa.RecordBatch.from_pydict({
                "page": page, "bits": pa.array([r.tobytes() for r in np.packbits(bits, axis=1)], pa.binary()),
                "crowded": pa.array([k.tobytes() for k in of_page[:len(page)]], pa.binary())})

    found = (texts.select("text").mapInArrow(keys, "page int, keys array<int>")
             .repartition("page").sortWithinPartitions("page").mapInArrow(pages, "page int, bits binary, crowded binary")).toArrow()
    rows = found["bits"].to_pylist()
    table = np.zeros((1 << PAGE_BITS, max(map(len, rows), default=1)), np.uint8)
    for page, bits in zip(found["page"].to_pylist(), rows, strict=True):
        # Slots are the lowest bits of a number, so a shorter page is repeated to the full length.
        table[page] = np.tile(np.frombuffer(bits, np.uint8), table.shape[1] // len(bits))
    return table, np.sort(np.frombuffer(b"".join(found["crowded"].to_pylist()), np.uint64))


def page_slots(key: np.ndarray, slots: int) -> list[np.ndarray]:
    """The two bits of each key among the ``slots`` of its page."""
    return [(key >> np.uint64(shift) & np.uint64(slots - 1)).astype(np.int64) for shift in (0, 16)]


def in_table(key: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether both bits of each key are set: true of all repeated keys and few others."""
    page = (key >> np.uint64(32) & np.uint64((1 << PAGE_BITS) - 1)).astype(np.int64)
    one, two = (table[page, slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1 for slot in page_slots(key, 8 * table.shape[1]))
    return (one & two).astype(bool)


def is_crowded(key: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    if not len(crowded):
        return np.zeros(len(key), bool)
    key = key & np.uint64((1 << 32 + PAGE_BITS) - 1)
    return crowded[np.minimum(np.searchsorted(crowded, key), len(crowded) - 1)] == key


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """(doc_id, copy, start, end) of byte ranges covered by repeated strings; ranges of a text may overlap."""
    table = texts.sparkSession.sparkContext.broadcast(repeated_key_table(texts))
    names = ["key", "doc_id", "copy", "start", "end", "part"]

    def candidates(batches):
        bits, crowded = table.value
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())

        def packed(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        rows, least = [], {}
        for batch in batches:
            texts = zip(*(batch.column(k).to_pylist() for k in ("doc_id", "copy", "text")), strict=True)
            for doc, copy, text in sorted(texts, key=lambda t: t[0]):
                key, first, last = passages(text)
                kept = np.flatnonzero(in_table(key, bits))
                key, first, last = key[kept], first[kept].tolist(), last[kept].tolist()
                single = is_crowded(key, crowded).tolist()
                strings = Rolling(text).hashes(LENGTH).astype(np.uint32).view(np.int32) if any(single) else None
                again = []

                def known(start, end):
                    """Whether a smaller document has this part; its range is then repeated."""
                    part = text[start:end]
                    if least.get(part, doc) < doc:
                        if again and start <= again[-1][1]:
                            again[-1][1] = max(end, again[-1][1])
                        else:
                            again.append([start, end])
                        return None
                    least[part] = doc
                    return part

                for k, a, b, alone in zip(key.astype(np.uint32).view(np.int32).tolist(), first, last, single, strict=True):
                    if (part := known(a, b + LENGTH)) is None:
                        continue
                    if not alone:
                        rows.append((k, doc, copy, a, b + LENGTH, part))
                        continue
                    for at in range(a, b + 1):
                        if a == b or (part := known(at, at + LENGTH)) is not None:
                            rows.append((int(strings[at]), doc, copy, at, at + LENGTH, part))
                # These are only passed on; those of one document stay together.
                rows += [(doc & (1 << 31) - 1, doc, copy, a, b, None) for a, b in again]
                if len(least) > REMEMBERED:
                    least.clear()
                if len(rows) > PACK_ROWS:
                    yield packed(rows)
                    rows = []
        if rows:
            yield packed(rows)

    def chunks(batches):
        for batch in batches:
            part = np.empty(batch.num_rows, object)
            part[:] = batch.column("part").to_pylist()
            yield {k: batch.column(k).to_numpy() for k in ("key", "doc_id", "copy", "start", "end")} | {"part": part}

    def trace(batches):
        for rows in whole_groups(chunks(batches), ["key"]):
            whole = np.array([p is None for p in rows["part"]])
            if whole.any():
                yield pa.RecordBatch.from_pydict({k: rows[k][whole].astype(t) for k, t in (
                    ("doc_id", np.int64), ("copy", np.int64), ("start", np.int64), ("end", np.int64))})
                rows = {k: v[~whole] for k, v in rows.items()}
                if whole.all():
                    continue
            lengths = np.array([len(p) for p in rows["part"]])
            text = b"".join(rows["part"])
            ends = np.cumsum(lengths)
            owner = np.repeat(np.arange(len(lengths)), lengths - LENGTH + 1)
            # The place of each string in the joined text: those across two parts are left out.
            place = np.arange(len(owner)) + owner * (LENGTH - 1)
            string, doc = Rolling(text).hashes(LENGTH)[place], rows["doc_id"][owner]
            order = np.argsort(string, kind="stable")
            new = np.r_[True, string[order][1:] != string[order][:-1]]
            least = np.minimum.reduceat(doc[order], np.flatnonzero(new))[np.cumsum(new) - 1]
            again = np.zeros(len(owner), bool)
            again[order] = doc[order] > least
            edge = np.r_[True, owner[1:] != owner[:-1]]
            begin = np.flatnonzero(again & (edge | ~np.r_[False, again[:-1]]))
            stop = np.flatnonzero(again & np.r_[edge[1:] | ~again[1:], True])
            at = owner[begin]
            offset = rows["start"][at] - (ends - lengths)[at]
            yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"][at], "copy": rows["copy"][at],
                                              "start": place[begin] + offset, "end": place[stop] + offset + LENGTH})

    return (texts.mapInArrow(candidates, "key int, doc_id long, copy long, start int, end int, part binary")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(trace, "doc_id long, copy long, start long, end long"))


def cut(text: bytes, starts: list[int], ends: list[int]) -> tuple[int, int, bytes]:
    """(removed bytes, removed runs, the rest) after removing the union of the ranges; touching ranges are one run."""
    kept, at, runs, removed = [], 0, 0, 0
    reached = -1
    for start, end in sorted(zip(starts, ends, strict=True)):
        if start > reached:
            kept.append(text[at:start])
            runs += 1
        removed += max(0, end - max(start, at))
        at = reached = max(at, end)
    return removed, runs, b"".join([*kept, text[at:]])


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (doc_id, text).

    A null text is empty. Rows that repeat a doc_id aren't each other's copies; rows without a
    doc_id keep everything and repeat nothing.
    """
    texts = _texts(docs)
    long = F.col("doc_id").isNotNull() & (F.length("text") >= LENGTH)
    first = saved(copied_texts(texts.where(long)), "copied-texts")
    marked = texts.join(F.broadcast(first), "copy", "left")
    copied = F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))
    texts = marked.where(~copied).select("doc_id", "copy", "text")
    ranges = (saved(repeated_stretches(texts.where(long)), "repeated-text").groupBy("doc_id", "copy")
              .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))

    @F.arrow_udf("n_removed long, n_spans long, kept binary")
    def rest(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = [cut(t, s or [], e or []) for t, s, e in
                zip(text.to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True)]
        removed, spans, kept = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                           pa.array(kept, pa.binary())], names=["n_removed", "n_spans", "kept"])

    joined = texts.join(ranges, ["doc_id", "copy"], "left").select(
        "doc_id", F.length("text").cast("long").alias("n_bytes"),
        rest.asNondeterministic()("text", F.col("ranges.start"), F.col("ranges.end")).alias("r"))
    n_bytes = F.length("text").cast("long")
    copies = marked.where(copied).select("doc_id", n_bytes.alias("n_bytes"), n_bytes.alias("n_removed"),
                                         F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"))
    return joined.select("doc_id", "n_bytes", "r.n_removed", "r.n_spans", "r.kept").unionByName(copies)


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated from earlier ones, and a digest of the rest."""
    return without_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
