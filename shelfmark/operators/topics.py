"""Vocabulary, term counts, LDA topic models and topic labels.

The vocabulary is a word count with a global top-k: exact ties are broken by
term, so the same corpus always gives the same term ids. Count vectors are
built inside the JVM from that vocabulary. LDA is Spark ML's online
variational Bayes; its input is written once, hash-partitioned and sorted, so
a fixed seed reproduces the model.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import parallelism

TOPIC_STRUCT = "struct<cluster_id:int,score:float>"
#: Fewest partitions of a fit; clusters with more cores use one for each core.
LDA_PARTITIONS = 16
LABELLED_STRUCT = "struct<cluster_id:int,score:float,value:string>"


def build_vocabulary(rows: DataFrame, tokens: str, size: int = 1000) -> DataFrame:
    """(term_id, term, tf, df): terms ranked by total count, then by term."""
    # A row's tokens stand in one array, so its distinct terms need no grouping by row: each
    # token counts once for tf and each distinct term once for df, in one aggregate by term.
    seen = F.concat(F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(1).alias("tf"), F.lit(0).alias("df"))),
                    F.transform(F.array_distinct(tokens),
                                lambda t: F.struct(t.alias("term"), F.lit(0).alias("tf"), F.lit(1).alias("df"))))
    counts = rows.select(F.inline(seen)).groupBy("term").agg(F.sum("tf").alias("tf"), F.sum("df").alias("df"))
    order = [F.desc("tf"), F.asc("term")]
    top = counts.orderBy(*order).limit(size)
    ranked = top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_id"),
                        "term", F.col("tf").cast("bigint").alias("tf"), F.col("df").cast("bigint").alias("df"))
    return ranked


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """The vocabulary as a list indexed by term id (bounded by the vocabulary size)."""
    return [r["term"] for r in vocabulary.orderBy("term_id").select("term").collect()]


def term_counts(rows: DataFrame, tokens: str, keys: list[str], vocabulary: DataFrame,
                min_tf: int = 1) -> DataFrame:
    """(keys..., term_id, term, count) for vocabulary terms counted at least ``min_tf`` times in a row.

    The counts are read off each row's own vector, so no tokens are shuffled.
    """
    terms = vocabulary_terms(vocabulary)
    vector = F.unwrap_udt(F.col("_vector"))
    counted = count_vectors(rows.select(*keys, tokens), tokens, terms, min_tf, "_vector").select(
        *keys, F.inline(F.arrays_zip(vector["indices"].alias("term_id"), vector["values"].alias("count"))))
    return counted.select(*keys, "term_id", F.get(F.lit(terms), F.col("term_id")).alias("term"),
                          F.col("count").cast("bigint").alias("count"))


def count_vectors(rows: DataFrame, tokens: str, terms: list[str], min_tf: float = 1.0,
                  output: str = "features") -> DataFrame:
    """Sparse term-count vectors over a fixed vocabulary; counts below ``min_tf`` are zero."""
    model = CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol=output, minTF=float(min_tf))
    return model.transform(rows)


def fit_lda(vectors: DataFrame, k: int, max_iter: int, order_by: list[str], seed: int = 7,
            partitions: int | None = None, features: str = "features") -> LocalLDAModel:
    """Online LDA with 5% mini-batches over a fixed partitioning and row order.

    Rows are dealt and sorted by a hash of the ``order_by`` columns, which must tell different
    rows apart. The mini-batches then depend on the rows and on ``partitions`` alone, not on how
    the input happens to be split. By default there is a partition for each core of the cluster, but
    ``LDA_PARTITIONS`` at least; name a number to fit the same model on clusters of different size.
    """
    partitions = partitions or max(LDA_PARTITIONS, parallelism(vectors.sparkSession))
    data = (vectors.select(F.xxhash64(*order_by).alias("key"), features)
            .repartition(partitions, "key").sortWithinPartitions("key"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", subsamplingRate=0.05,
                  featuresCol=features)
        model = lda.fit(data)
    finally:
        data.unpersist()
    return model


def describe_topics(model, vocabulary: DataFrame, n: int = 20) -> DataFrame:
    """(topic, rank, term_id, term, weight): each topic's ``n`` heaviest terms."""
    topics = model.describeTopics(n)
    long = topics.select(F.col("topic").cast("int").alias("topic"),
                         F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "t"))
    long = long.select("topic", (F.col("pos") + 1).cast("int").alias("rank"),
                       F.col("t.termIndices").cast("int").alias("term_id"),
                       F.col("t.termWeights").alias("weight"))
    return long.join(F.broadcast(vocabulary.select("term_id", "term")), "term_id").select(
        "topic", "rank", "term_id", "term", "weight")


def topic_coherence(rows: DataFrame, tokens: str, topics: DataFrame) -> DataFrame:
    """``topics`` (with ``terms``, heaviest first) plus ``coherence``: how often a topic's terms share a row.

    It is the mean of ln((D(a, b) + 1) / D(a)) over all terms a and later terms b, where D counts the rows that hold
    them; NULL with fewer than two terms. A row gives only those of its pairs that some topic asks for.
    """
    places = F.posexplode("terms")
    first = topics.select("terms", places.alias("i", "a"))
    pairs = first.select("a", F.explode(F.slice("terms", F.col("i") + 2, F.size("terms"))).alias("b"))
    # At most a few hundred topics of some twenty terms each.
    wanted = {r.a: r.b for r in pairs.groupBy("a").agg(F.collect_set("b").alias("b")).collect()}
    partners = F.create_map(*(F.lit(v) for pair in wanted.items() for v in pair)).cast("map<string,array<string>>")
    held = rows.select(F.array_distinct(tokens).alias("held")).select("held", F.explode("held").alias("a"))
    partner = F.try_element_at(partners, F.col("a"))
    found = held.where(partner.isNotNull()).select("a", F.explode(F.concat(
        F.array(F.lit(None).cast("string")), F.array_intersect(partner, "held"))).alias("b"))
    counts = {(r.a, r.b): r.n for r in found.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).collect()}

    @F.udf("double")
    def coherence(terms):
        values = [math.log((counts.get((a, b), 0) + 1) / counts[a, None]) for i, a in enumerate(terms) for b in terms[i + 1:]]
        return sum(values) / len(values) if values else None

    return topics.withColumn("coherence", coherence("terms"))


def topic_words(topic_terms: DataFrame) -> list[str]:
    """Label of every topic: its terms in rank order joined with spaces (k entries)."""
    labels = topic_terms.groupBy("topic").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda x: x["term"]), " ").alias("value"))
    rows = labels.collect()
    k = max([r["topic"] for r in rows], default=-1) + 1
    out = [""] * k
    for r in rows:
        out[r["topic"]] = r["value"]
    return out


def topic_distribution(model, vectors: DataFrame) -> DataFrame:
    out = model.transform(vectors)
    return out.withColumn("mixture", vector_to_array(F.col("topicDistribution"))).drop("topicDistribution")


def ranked_topics(scores: Column) -> Column:
    """Topics ordered by score, highest first; equal scores put the higher id first."""
    pairs = F.transform(scores, lambda s, i: F.struct(s.cast("double").alias("s"), i.alias("i")))
    return F.sort_array(pairs, asc=False)


def top_topics(scores: Column, n: int = 4) -> list[Column]:
    """Columns topic_{n-1} … topic_0: the likeliest first, each struct(cluster_id, score)."""
    ranked = ranked_topics(scores)
    cols = []
    for j in range(n):
        e = F.get(ranked, j)
        cols.append(F.when(e.isNotNull(), F.struct(e["i"].cast("int").alias("cluster_id"),
                                                   e["s"].cast("float").alias("score")))
                    .alias(f"topic_{n - 1 - j}"))
    return cols


def labelled_top_topics(scores: Column, labels: list[str], n: int = 4) -> list[Column]:
    """``top_topics`` with each topic's word list as ``value``."""
    ranked = ranked_topics(scores)
    label_arr = F.array(*[F.lit(v) for v in labels]) if labels else F.array().cast("array<string>")
    cols = []
    for j in range(n):
        e = F.get(ranked, j)
        cols.append(F.when(e.isNotNull(), F.struct(
            e["i"].cast("int").alias("cluster_id"), e["s"].cast("float").alias("score"),
            F.get(label_arr, e["i"]).alias("value"))).alias(f"topic_{n - 1 - j}"))
    return cols


def nth_lowest_topic(scores: Column, labels: list[str], position: int = 3) -> Column:
    """The topic at ``position`` of the ascending score order (ties by ascending id)."""
    pairs = F.transform(scores, lambda s, i: F.struct(s.cast("double").alias("s"), i.alias("i")))
    e = F.get(F.sort_array(pairs, asc=True), position)
    label_arr = F.array(*[F.lit(v) for v in labels]) if labels else F.array().cast("array<string>")
    return F.struct(e["i"].cast("int").alias("cluster_id"), e["s"].cast("float").alias("score"),
                    F.get(label_arr, e["i"]).alias("value"))


def resolve_terms(topic_term_ids: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(topic, rank, term_id) → (topic, rank, term_id, term) through the vocabulary."""
    vocab = F.broadcast(vocabulary.select("term_id", "term"))
    return topic_term_ids.join(vocab, "term_id").select("topic", "rank", "term_id", "term")
