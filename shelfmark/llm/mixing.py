"""Sampling documents so that the mix of sources, languages and topics meets target shares.

Iterative proportional fitting (raking): the tokens of every combination of source, language
and topic, a cell, are scaled until each marginal has its target shares. A document is then
drawn with its cell's rate. Where a cell would need more than every document once, its
documents carry a weight above 1, so the expected weighted tokens always meet the targets.

Everything is DataFrame operations: one pass counts tokens by cell, the fitting works on the
table of cells, and the draw is a join with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import read, saved

MARGINS = ("source", "lang", "topic")
#: A target share is the present share to this power, scaled to sum to one: below 1 evens out.
TEMPER = {"source": 0.5, "lang": 0.7, "topic": 0.7}
TOKEN_FRACTION = 0.5
TOPIC_PHRASES = {
    "licensing": ("License", "Licensed under", "Copyright"),
    "contact": ("@", "[EMAIL]", "[PHONE]"),
    "credentials": ("password", "token =", "key ="),
}
MAX_ROUNDS = 60
TOLERANCE = 1e-3
NONE = "(none)"
#: Characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = (r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF"
            r"\x{20000}-\x{3FFFF}")
# A space has been counted for the first character after it; marks belong to the character before them.
_FURTHER = rf"(?=[{UNSPACED}])(?<=[^ \n])\P{{M}}"
_WORD_AFTER = rf"[{UNSPACED}](?=[\p{{L}}\p{{N}}&&[^{UNSPACED}]])"


def count_tokens(text: Column) -> Column:
    """Spaces and line breaks plus one, a measure of length in words; none in a null or empty text.

    In scripts written without spaces, each character counts as a word.
    """
    bare = F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))
    unspaced = F.when(F.octet_length(text) > F.char_length(text), F.regexp_count(text, F.lit(_FURTHER))
                      + F.regexp_count(text, F.lit(_WORD_AFTER))).otherwise(0)
    return F.when(F.coalesce(F.octet_length(text), F.lit(0)) > 0,
                  F.octet_length(text) - F.octet_length(bare) + 1 + unspaced).otherwise(0).cast("long")


def topic_of(text: Column, phrases: dict[str, tuple[str, ...]] | None = None) -> Column:
    """The first topic with a phrase that occurs in the text, else "general"."""
    out = F.lit("general")
    for topic, any_of in reversed((phrases or TOPIC_PHRASES).items()):
        out = F.when(reduce(Column.__or__, (F.contains(text, F.lit(p)) for p in any_of)), topic).otherwise(out)
    return out


def tempered_shares(cells: DataFrame, powers: dict[str, float] | None = None) -> dict[str, DataFrame]:
    """Target shares (value, share) for each margin, evened out from the present ones."""
    out = {}
    for margin, power in (powers or TEMPER).items():
        raised = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
        total = raised.agg(F.sum("share").alias("total"))
        out[margin] = raised.join(F.broadcast(total)).select("value", (F.col("share") / F.col("total")).alias("share"))
    return out


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``wanted``: tokens scaled until every margin has its target shares.

    ``cells`` holds one row per combination of margins, with ``tokens`` above 0. A value
    without a target keeps no tokens. Fitting ends when all margins are within
    ``TOLERANCE`` of their targets, or after ``MAX_ROUNDS`` if they contradict each other.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    now = cells.withColumn("wanted", F.col("tokens").cast("double"))
    targets = {m: saved(t.select(F.col("value").alias(m), (F.col("share") * total).alias("goal")), "mixing")
               for m, t in targets.items()}
    for _ in range(MAX_ROUNDS if total else 0):
        off = F.lit(0.0)
        for margin, goals in targets.items():
            have = now.groupBy(margin).agg(F.sum("wanted").alias("have"))
            factor = have.join(goals, margin, "left").select(margin, F.when(
                F.col("have") > 0, F.coalesce("goal", F.lit(0.0)) / F.col("have")).otherwise(0.0).alias(f"by_{margin}"))
            now = now.join(factor, margin).withColumn("wanted", F.col("wanted") * F.col(f"by_{margin}"))
            off = F.greatest(off, F.when(F.col("wanted") > 0, F.abs(F.col(f"by_{margin}") - 1)).otherwise(0.0))
        now = saved(now.select(*cells.columns, "wanted", off.alias("off")), "mixing")
        worst = now.agg(F.max("off")).first()[0]
        now = now.drop("off")
        if worst < TOLERANCE:
            break
    return now


def draw(docs: DataFrame, topic: Column, tokens: Column, fraction: float = TOKEN_FRACTION, seed: int = 1,
         targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every row of ``docs`` as ``row``, its margins and tokens, and how it is to be sampled.

    ``probability`` is the chance to be drawn, ``sampled`` the outcome, ``weight`` what a drawn
    document counts for. The outcome depends on doc_id and ``seed`` alone, so repeated rows share
    it. Null margins form a value of their own, "(none)". Documents without tokens weigh
    nothing in the mix and are drawn with probability ``fraction``.
    """
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                         F.coalesce(F.col("source").cast("string"), F.lit(NONE)).alias("source"),
                         F.coalesce(F.col("lang").cast("string"), F.lit(NONE)).alias("lang"),
                         F.coalesce(topic, F.lit(NONE)).alias("topic"), tokens.alias("tokens"))
    cells = saved(marked.where(F.col("tokens") > 0).groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "mixing")
    fitted = rake(cells, targets or tempered_shares(cells))
    rates = fitted.select(*MARGINS, (fraction * F.col("wanted") / F.col("tokens")).alias("rate"))
    rate = F.when(F.col("tokens") > 0, F.col("rate")).otherwise(fraction)
    chance = F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return (marked.join(rates, list(MARGINS), "left").withColumn("rate", rate)
            .select("row", *MARGINS, "tokens", F.least("rate", F.lit(1.0)).alias("probability"),
                    F.greatest("rate", F.lit(1.0)).alias("weight"))
            .withColumn("sampled", chance < F.col("probability")))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is sampled into the mix."""
    docs = read(spark, folder, "documents")
    narrow = saved(docs.select("doc_id", "source", "lang", topic_of(F.col("text")).alias("topic"),
                               count_tokens(F.col("text")).alias("tokens")), "mixing")
    return draw(narrow, F.col("topic"), F.col("tokens")).select(
        "row.doc_id", *MARGINS, "tokens", "probability", "weight", "sampled")


def sample_mixture(docs: DataFrame) -> DataFrame:
    """The drawn documents with their ``sampling_weight`` as a last column."""
    drawn = draw(docs, topic_of(F.col("text")), count_tokens(F.col("text"))).where("sampled")
    columns = [c for c in docs.columns if c != "sampling_weight"]
    return drawn.select(*(F.col("row")[c].alias(c) for c in columns), F.col("weight").alias("sampling_weight"))
