"""Research-guide jobs: fetch the listed pages, extract their text, model topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.operators import guides as g
from shelfmark.operators import topics as tp
from shelfmark.operators.sinks import write_stage
from shelfmark.session import path_kind, run_dir
from shelfmark.sources.tables import read_table

GUIDE_TOPICS = 10
GUIDE_ITERATIONS = 15
GUIDE_MIN_TF = 10
VOCABULARY_SIZE = 1000
TOPIC_TERMS = 20
SEED = 7


def _list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "guide_list")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "guide_fetches")


def replay_outcomes(spark: SparkSession, folder: str, urls: DataFrame | None = None) -> DataFrame:
    """Outcome of every URL in the fetch log, optionally only for ``urls``."""
    log = _log(spark, folder)
    if urls is not None:
        log = log.join(urls.select("url").where(F.col("url").isNotNull()).distinct(), "url", "left_semi")
    return g.fetch_outcomes(log)


def fetch_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every list row with its HTML body or failure, written as Parquet."""
    pages = _list(spark, folder)
    fetched = g.attach_outcomes(pages, replay_outcomes(spark, folder, pages))
    return write_stage(fetched, run_dir(spark, "guide_fetched"))


def fetch_pages_live(spark: SparkSession, folder: str, out: str | None = None, transport=None) -> DataFrame:
    """Fetch every distinct listed URL over HTTP (or ``transport``) and save each
    list row with its body or failure, as ``fetch_pages`` does from the log."""
    pages = _list(spark, folder)
    fetched = g.attach_outcomes(pages, g.fetch_live(pages, transport))
    return write_stage(fetched, out or run_dir(spark, "guide_fetched_live"))


def refetch_pages(spark: SparkSession, folder: str, urls: DataFrame | None = None, **options) -> DataFrame:
    """Fetch the listed pages again and compare them with the logged fetch; written as Parquet.

    ``urls`` (by default those listed) and ``options`` go to ``fetch_live``.
    """
    pages = _list(spark, folder)
    out = run_dir(spark, "guide_refetched")
    now = write_stage(g.fetch_live(pages if urls is None else urls, **options), f"{out}/answers")
    return write_stage(g.compare_fetches(pages, now, replay_outcomes(spark, folder, pages)), f"{out}/pages")


def fetch_resume(spark: SparkSession, folder: str, state: str | None = None, batches: int = 8,
                 stop_after: int | None = None) -> DataFrame | None:
    """The guide fetch in URL batches, each batch's outcomes saved as soon as known.

    A rerun with the same ``state`` folder fetches only URLs without a saved
    outcome. The fetch log is written once, partitioned by URL batch, so each
    batch reads only its own part. ``stop_after`` ends the run after that many
    batches, as a stopped job would; the call then returns None.
    """
    state = state or run_dir(spark, "guide_fetch_resume")
    pages = _list(spark, folder)
    bucket = F.pmod(F.xxhash64("url"), F.lit(batches)).cast("int")
    urls = pages.select("url").where(F.col("url").isNotNull()).distinct().withColumn("bucket", bucket)
    log_path = f"{state}/log_by_batch"
    if not path_kind(spark, f"{log_path}/_SUCCESS"):
        # What a stopped run may have left here only repeats log rows, which changes no outcome.
        _log(spark, folder).withColumn("bucket", bucket).write.mode("append").partitionBy("bucket").parquet(log_path)
    log = spark.read.parquet(log_path)
    saved_path = f"{state}/outcomes"
    done = 0
    for b in range(batches):
        batch = urls.where(F.col("bucket") == b).select("url")
        if path_kind(spark, saved_path):
            batch = batch.join(spark.read.parquet(saved_path).select("url"), "url", "left_anti")
        part = log.where(F.col("bucket") == b).drop("bucket").join(batch, "url", "left_semi")
        outcomes = g.fetch_outcomes(part).select("url", "status", "content", "error")
        outcomes.write.mode("append").parquet(saved_path)
        done += 1
        if stop_after is not None and done >= stop_after:
            return None
    saved = spark.read.parquet(saved_path)
    return g.attach_outcomes(pages, saved)


def fetch_outcomes_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch outcomes per web host."""
    # Only whether a page has content matters here, so the bodies stay out of the shuffle.
    log = _log(spark, folder).withColumn("content", F.left("content", F.lit(1)))
    o = g.fetch_outcomes(log)
    rows = o.select(F.lower(g.raw_host(F.col("url"))).alias("host"),
                    g.outcome_class(F.col("status"), F.col("content")).alias("outcome"))
    return rows.groupBy("host", "outcome").agg(F.count(F.lit(1)).alias("urls"))


def list_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct list rows with copies and flags; invalid rows go to quarantine."""
    out = run_dir(spark, "guide_list_validation")
    checked = write_stage(g.validate_list(_list(spark, folder)), f"{out}/checked")
    checked.where(~F.col("valid")).write.parquet(f"{out}/quarantine")
    return checked


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    return g.page_parts(g.fetch_outcomes(_log(spark, folder)))


def visible_text(spark: SparkSession, folder: str) -> DataFrame:
    return _parts(spark, folder).select("url", "text")


def meta_tags(spark: SparkSession, folder: str) -> DataFrame:
    return _parts(spark, folder).select("url", "subject", "description")


def header_main_regions(spark: SparkSession, folder: str) -> DataFrame:
    return _parts(spark, folder).select("url", "header", "main")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched pages read from Parquet, plus the weighted word string, written as Parquet."""
    fetched = fetch_pages(spark, folder)
    parts = g.page_parts(fetched.select("url", "status", "content").dropDuplicates(["url"]))
    return write_stage(g.page_text(fetched, parts), run_dir(spark, "guide_text"))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    return g.guide_tokens(page_text(spark, folder))


def guide_tokens_from(page_rows: DataFrame) -> DataFrame:
    """Tokens of already computed page-text rows."""
    return g.guide_tokens(page_rows)


def token_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Guide tokens, written once so every later step reads the same rows."""
    return write_stage(tokens(spark, folder), run_dir(spark, "guide_tokens"))


def vocabulary(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> DataFrame:
    rows = rows if rows is not None else token_stage(spark, folder)
    return tp.build_vocabulary(rows, "tokens", VOCABULARY_SIZE)


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary terms reaching ten occurrences in a page, with their counts."""
    rows = token_stage(spark, folder)
    vocab = vocabulary(spark, folder, rows)
    counted = tp.term_counts(rows, "tokens", ["guide_id", "page_id"], vocab, GUIDE_MIN_TF)
    return counted.select("guide_id", "page_id", "term_id", "term", "count")


def model(spark: SparkSession, folder: str):
    """(token rows, vocabulary, count vectors, fitted model, topic terms) of the guide corpus."""
    rows = token_stage(spark, folder)
    vocab = write_stage(vocabulary(spark, folder, rows), run_dir(spark, "guide_vocabulary"))
    terms = tp.vocabulary_terms(vocab)
    vectors = tp.count_vectors(rows, "tokens", terms, GUIDE_MIN_TF)
    lda = tp.fit_lda(vectors, GUIDE_TOPICS, GUIDE_ITERATIONS, ["guide_id", "page_id", "tokens"], SEED)
    topic_terms = tp.describe_topics(lda, vocab, TOPIC_TERMS)
    return rows, vocab, vectors, lda, topic_terms


def topic_model(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder)[4]


def topic_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    _, _, vectors, lda, _ = model(spark, folder)
    return tp.topic_distribution(lda, vectors).select("guide_id", "page_id", "mixture")


def topic_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's four likeliest topics with their word lists."""
    _, _, vectors, lda, topic_terms = model(spark, folder)
    labels = tp.topic_words(topic_terms)
    mixed = tp.topic_distribution(lda, vectors)
    return mixed.select("guide_id", "page_id", *tp.labelled_top_topics(F.col("mixture"), labels))


def topic_top_pages(spark: SparkSession, folder: str, per_topic: int = 10) -> DataFrame:
    """For each topic, the distinct pages that belong to it most strongly."""
    _, _, vectors, lda, topic_terms = model(spark, folder)
    labels = tp.topic_words(topic_terms)
    mixed = tp.topic_distribution(lda, vectors).select("page_id", "guide_id", "page_name", "mixture")
    long = mixed.select("page_id", "guide_id", "page_name",
                        F.posexplode("mixture").alias("topic", "weight")).where(F.col("weight") > 0)
    best = long.groupBy("topic", "page_id").agg(F.max_by(F.struct("guide_id", "page_name"), "weight").alias("g"),
                                                F.max("weight").alias("weight"))
    w = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("page_id"))
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_topic)
    label_arr = F.array(*[F.lit(v) for v in labels])
    return ranked.select(F.col("topic").cast("int").alias("topic"), F.get(label_arr, F.col("topic")).alias("topic_terms"),
                         F.col("rank").cast("int").alias("rank"), "page_id", F.col("g.guide_id").alias("guide_id"),
                         F.col("g.page_name").alias("page_name"), "weight")


def duplicate_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with identical extracted words under different page ids."""
    return g.duplicate_word_pages(page_text(spark, folder))
