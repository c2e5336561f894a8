"""Topic model over current Dublin Core records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import remove_stop_words, tokenize_words
from shelfmark.operators import topics as tp
from shelfmark.operators.sinks import write_stage
from shelfmark.plans.dc import current_records
from shelfmark.session import run_dir

DC_TOPICS = 10
DC_ITERATIONS = 15
VOCABULARY_SIZE = 1000
SEED = 7


def dc_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of title, every subject and description of current records, written once."""
    cur = current_records(spark, folder)
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.array_join(F.coalesce("subjects", F.array()), " "),
                       F.coalesce("description", F.lit("")))
    tok = cur.select("oai_id", tokenize_words(text).alias("word_tokens"))
    rows = remove_stop_words(tok, "word_tokens", "tokens", []).drop("word_tokens")
    return write_stage(rows, run_dir(spark, "dc_tokens"))


def topic_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each current record with its four strongest topics and their word lists."""
    rows = dc_tokens(spark, folder)
    vocab = write_stage(tp.build_vocabulary(rows, "tokens", VOCABULARY_SIZE),
                        run_dir(spark, "dc_vocabulary"))
    vectors = tp.count_vectors(rows, "tokens", tp.vocabulary_terms(vocab), 1)
    lda = tp.fit_lda(vectors, DC_TOPICS, DC_ITERATIONS, ["oai_id"], SEED)
    labels = tp.topic_words(tp.describe_topics(lda, vocab, 20))
    mixed = tp.topic_distribution(lda, vectors)
    return mixed.select("oai_id", *tp.labelled_top_topics(F.col("mixture"), labels))
