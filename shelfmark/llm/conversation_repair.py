"""Repair of damaged conversations: blank and repeated turns go, wrong roles and missing turns are mended.

Conversations are sorted across tasks and cut into pieces of bounded size, so one conversation may
hold most of the rows. The roles and faults of a piece form a string with one character a turn (see
``turn_grammar``). Re-Pair finds the pairs of symbols that occur most over all strings and
names each pair by a new symbol, round after round; what a rule costs is worked out once and used
for every conversation. A conversation in one piece is repaired where it lies. Only those cut between two tasks
or too large for one piece are put together: each of their pieces gives one small matrix, and
these decide with which states the pieces begin and end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.llm.common import saved
from shelfmark.llm.turn_grammar import CLOSING, START, TurnGrammar, apply_edits, joined, last_state

PIECE_TURNS = 4096
PIECE_CHARACTERS = 4 << 20
#: A rule of round r spans at most 2**r turns, so twelve rounds are enough for a whole piece.
ROUNDS = 12
#: A pair must make up this share of all symbols to become a rule. Rarer pairs cost time, not results.
WORTH_A_RULE = 0.001
SPACES = " \t\n\v\f\r"
LEGAL = ("su", "ua", "au")

_PIECE = pa.schema([
    ("conv_id", pa.int64()), ("piece", pa.int64()), ("whole", pa.bool_()), ("turns", pa.string()),
    ("digests", pa.list_(pa.binary())), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())),
    ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("distinct_turns", pa.int64()),
    ("first_role", pa.string()), ("last_role", pa.string()), ("illegal", pa.int64())])
_PIECE_DDL = ("conv_id long, piece long, whole boolean, turns string, digests array<binary>, roles array<string>, "
              "texts array<string>, first_turn long, last_turn long, distinct_turns long, first_role string, "
              "last_role string, illegal long")
_LONGS = T.ArrayType(T.LongType())
_TURN = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])


def turn_symbol(role: str, text: str, seen: bool) -> str:
    """The character of a turn: its first fault of blank, duplicate and cut off, and its role."""
    text = text.strip(SPACES)
    if not text:
        return "b"
    if seen:
        return "d"
    letter = role[0] if role[:1] in ("s", "u", "a") else "o"
    return letter if text[-1] in ".!?" else letter.upper()


def stretches(rows: Iterator[tuple], piece_turns: int = PIECE_TURNS) -> Iterator[tuple[list[tuple], bool]]:
    """Sorted rows (conv_id, turn, role, text) of one task cut into pieces, and whether a piece is surely a whole conversation.

    The first and the last conversation of a task may go on in another task.
    """
    held, size, open_ = [], 0, True
    for row in rows:
        if held and row[0] != held[0][0]:
            yield held, not open_
            held, size, open_ = [], 0, False
        elif len(held) == piece_turns or size > PIECE_CHARACTERS:
            yield held, False
            held, size, open_ = [], 0, True
        held.append(row)
        size += len(row[3])
    if held:
        yield held, False


def described(held: list[tuple], whole: bool, piece: int) -> dict:
    """One piece as a row of ``_PIECE``. Turns seen before are only looked for within the piece."""
    seen, symbols, digests = set(), [], []
    for _, _, role, text in held:
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        symbols.append(turn_symbol(role, text, digest in seen))
        digests.append(digest)
        seen.add(digest)
    turns = [r[1] for r in held if r[1] is not None]
    roles = [r[2] for r in held]
    return {"conv_id": held[0][0], "piece": piece, "whole": whole, "turns": "".join(symbols), "digests": None if whole else digests,
            "roles": roles, "texts": [r[3] for r in held], "first_turn": min(turns, default=None),
            "last_turn": max(turns, default=None), "distinct_turns": len(set(turns)), "first_role": roles[0][:1],
            "last_role": roles[-1][:1], "illegal": sum(a[:1] + b[:1] not in LEGAL for a, b in zip(roles, roles[1:]))}


def conversation_pieces(conversations: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """The conversations in order of turn (nulls first), cut into pieces; equal turns are ordered by role and text."""
    def text(c):
        return F.coalesce(F.col(c), F.lit(" "))

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role").alias("role"),
                                text("text").alias("text"))
    # Only the beginnings of texts are sampled to place the cuts between tasks.
    rows = (rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
            .sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("task", F.spark_partition_id()))

    def run(batches):
        task = [0]

        def each():
            for batch in batches:
                if batch.num_rows:
                    task[0] = batch.column("task")[0].as_py()
                yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True)

        out, size = [], 0
        for n, (held, whole) in enumerate(stretches(each(), piece_turns)):
            out.append(described(held, whole, (task[0] << 31) + n))
            size += len(held)
            if size >= PIECE_TURNS:
                yield pa.RecordBatch.from_pylist(out, _PIECE)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, _PIECE)

    return rows.mapInArrow(run, _PIECE_DDL)


def without_earlier_turns(parts: DataFrame) -> DataFrame:
    """``parts`` of conversations with those turns marked as duplicates that an earlier piece has."""
    turn = F.substr("turns", F.col("at") + 1, F.lit(1))
    rows = (parts.select("conv_id", "piece", "turns", F.posexplode("digests").alias("at", "digest"))
            .where(~turn.isin("b", "d")).select("conv_id", "piece", "at", "digest"))
    first = F.min("piece").over(Window.partitionBy("conv_id", "digest"))
    again = (rows.withColumn("first", first).where(F.col("piece") > F.col("first"))
             .groupBy("piece").agg(F.collect_list("at").alias("again")))

    marked = F.array_join(F.transform(F.split("turns", ""), lambda t, i: F.when(
        F.array_contains(F.coalesce("again", F.array().cast("array<int>")), i), "d").otherwise(t)), "")
    return parts.join(again, "piece", "left").withColumn("turns", marked).drop("again", "digests")


def learned_rules(turns: DataFrame) -> list[tuple[str, str]]:
    """Re-Pair over all strings of ``turns``: (new symbol, pair), the most frequent pairs first.

    A round replaces several pairs at once, none of which shares a symbol with another. Only the
    counts of pairs reach this process.
    """
    rules = []
    strings = saved(turns.groupBy("turns").agg(F.count(F.lit(1)).alias("n")), "turn-grammar")
    for _ in range(ROUNDS):
        pairs = strings.where(F.length("turns") > 1).select("n", F.explode(F.transform(
            F.sequence(F.lit(1), F.length("turns") - 1), lambda i: F.substr("turns", i, F.lit(2)))).alias("pair"))
        counts = pairs.groupBy("pair").agg(F.sum("n").alias("n"))
        total = F.sum("n").over(Window.partitionBy())
        frequent = (counts.withColumn("total", total).where(F.col("n") > F.greatest(F.lit(1), F.col("total") * WORTH_A_RULE))
                    .orderBy(F.desc("n"), "pair").collect())
        used, new = set(), []
        for pair in (r.pair for r in frequent):
            if not used & set(pair):
                used |= set(pair)
                new.append((chr(0xE000 + len(rules) + len(new)), pair))
        if not new:
            break
        rules += new
        text = F.col("turns")
        for symbol, pair in new:
            text = F.replace(text, F.lit(pair), F.lit(symbol))
        strings = saved(strings.select(text.alias("turns"), "n"), "turn-grammar")
    return rules


def part_states(parts: DataFrame, grammar: TurnGrammar) -> DataFrame:
    """(piece, start, end, closing): the states between the pieces of each conversation, and the turns to add after it.

    Of each piece only its matrix is gathered, 32 numbers for up to ``PIECE_TURNS`` turns.
    """
    @F.arrow_udf(_LONGS)
    def matrix(turns: pa.Array) -> pa.Array:
        whole = (grammar.matrix(t) for t in turns.to_pylist())
        return pa.array([sum(m[0] + m[1], []) for m in whole], pa.list_(pa.int64()))

    @F.arrow_udf(T.ArrayType(_LONGS))
    def states(matrices: pa.Array) -> pa.Array:
        out = []
        for rows in matrices.to_pylist():
            parts = [([r[4 * i:4 * i + 4] for i in range(4)], [r[16 + 4 * i:20 + 4 * i] for i in range(4)]) for r in rows]
            whole, between = parts[0], []
            for part in parts[1:]:
                whole = joined(whole, part)
                between.append([bytes(row) for row in whole[2]])
            _, end = last_state(whole)
            ways = [[end, CLOSING[end]]]
            for middle in reversed(between):
                ways[-1].insert(0, middle[START][ways[-1][0]])
                ways.append([ways[-1][0], 0])
            ways[-1].insert(0, START)
            out.append(ways[::-1])
        return pa.array(out, pa.list_(pa.list_(pa.int64())))

    rows = parts.select("conv_id", "piece", matrix("turns").alias("matrix")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", "matrix"))).alias("parts"))
    ways = rows.select(F.inline(F.arrays_zip(F.col("parts.piece").alias("piece"), states("parts.matrix").alias("way"))))
    return ways.select("piece", *(F.col("way")[i].alias(c) for i, c in enumerate(("start", "end", "closing"))))


def _mended(grammar: TurnGrammar) -> Column:
    @F.arrow_udf(T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
                               T.StructField("repaired", T.ArrayType(_TURN))]))
    def mend(turns: pa.Array, roles: pa.Array, texts: pa.Array, start: pa.Array, end: pa.Array, closing: pa.Array) -> pa.Array:
        out = []
        for symbols, role, text, i, j, more in zip(*(c.to_pylist() for c in (turns, roles, texts, start, end, closing)), strict=True):
            matrix = grammar.matrix(symbols)
            if j is None:
                _, j = last_state(matrix)
                more = CLOSING[j]
            audit = grammar.edits(symbols, i, j) + "I" * more
            turns_left = apply_edits(audit, list(zip(role, text, strict=True)), i)
            out.append({"cost": matrix[0][i][j] + 2 * more, "audit": audit,
                        "repaired": [{"role": r, "text": t} for r, t in turns_left]})
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("repaired", pa.list_(turn))]))

    return mend("turns", "roles", "texts", "start", "end", "closing")


def repaired_pieces(conversations: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """The repaired turns of ``conversations`` (conv_id, turn, role, text) as arrays, with the edits that led to them.

    Pieces with ``whole`` hold one conversation each; the others, in order of ``piece``, make up theirs. A
    null role or text counts as one space, a null conv_id as a conversation of its own. Repeated rows are
    duplicates of the first. No rows give no rows.
    """
    pieces = saved(conversation_pieces(conversations, piece_turns), "conversation-pieces")
    parts = saved(without_earlier_turns(pieces.where(~F.col("whole"))), "conversation-parts")
    whole = pieces.where("whole").drop("digests")
    grammar = TurnGrammar(learned_rules(whole.select("turns").unionByName(parts.select("turns"))))
    none = F.lit(None).cast("long")
    whole = whole.withColumns({"start": F.lit(START).cast("long"), "end": none, "closing": none})
    parts = parts.join(part_states(parts, grammar), "piece")
    mended = whole.unionByName(parts).withColumn("mended", _mended(grammar)).drop("roles", "texts", "start", "end", "closing")
    return saved(mended.select("*", "mended.*").drop("mended"), "conversations-repaired")


def _lines() -> Column:
    return F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))


def part_digests(parts: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of conversations in several pieces, hashed as they stream by in order."""
    def run(batches):
        conv, digest, empty = None, None, True
        schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
        for batch in batches:
            done = []
            for of, lines in zip(batch.column("conv_id").to_pylist(), batch.column("lines").to_pylist(), strict=True):
                if digest is None or of != conv:
                    if digest is not None:
                        done.append({"conv_id": conv, "repaired_sha256": digest.hexdigest()})
                    conv, digest, empty = of, hashlib.sha256(), True
                for line in lines:
                    digest.update(("" if empty else "\n").encode() + line.encode())
                    empty = False
            yield pa.RecordBatch.from_pylist(done, schema)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "repaired_sha256": digest.hexdigest()}], schema)

    rows = parts.select("conv_id", "piece", _lines().alias("lines"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
            .mapInArrow(run, "conv_id long, repaired_sha256 string"))


def repair_report(pieces: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired_pieces``: its faults, the edits and a digest of what is left.

    ``gaps`` counts turn numbers missing between the first and the last; ``illegal`` counts neighbouring turns
    whose roles can't follow one another.
    """
    faults = {c: F.regexp_count("turns", F.lit(p)).cast("long") for c, p in
              (("blank", "b"), ("duplicate", "d"), ("truncated", "[SUAO]"))}
    pieces = pieces.withColumns(faults)
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("distinct_turns"), F.lit(0)).alias("gaps")
    columns = ["conv_id", gaps, "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    whole = pieces.where("whole").select(*columns, F.sha2(F.array_join(_lines(), "\n"), 256).alias("repaired_sha256"))

    parts = pieces.where(~F.col("whole"))
    order = Window.partitionBy("conv_id").orderBy("piece")
    before = F.lag("last_role").over(order)
    met = parts.withColumns({
        "illegal": F.col("illegal") + F.when(~F.concat(before, "first_role").isin(*LEGAL), 1).otherwise(0),
        "distinct_turns": F.col("distinct_turns") - F.when(F.lag("last_turn").over(order) == F.col("first_turn"), 1).otherwise(0)})
    sums = met.groupBy("conv_id").agg(
        F.min("first_turn").alias("first_turn"), F.max("last_turn").alias("last_turn"),
        *(F.sum(c).alias(c) for c in ("distinct_turns", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "audit"))), lambda p: p["audit"]), "").alias("audit"))
    digests = part_digests(parts).withColumnRenamed("conv_id", "of")
    joined_parts = sums.join(digests, F.col("conv_id").eqNullSafe(F.col("of")))
    return whole.unionByName(joined_parts.select(*columns, "repaired_sha256"))
