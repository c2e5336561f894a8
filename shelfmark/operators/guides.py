"""Research-guide pages: the fetch rule, page text and tokens.

A fetch log row records one HTTP attempt for a URL. Replaying the log gives
each URL the outcome a live fetch would have had: of the rows of one attempt
number the latest counts, and the first attempt (1 to ``max_attempts``) with a
status is the answer. Everything is computed with one shuffle on the URL.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.html_text import html_page
from shelfmark.functions.text import (
    GUIDE_STOP_WORDS, collapse_whitespace, field_boost, letters_only, remove_stop_words,
    tokenize_whitespace,
)
from shelfmark.session import parallelism
from shelfmark.sources.http import Pacer, default_transport, fetch_with_retries
from shelfmark.sources.tables import spread

LIST_COLUMNS = ["guide_id", "guide_name", "page_id", "page_name", "url"]
SUBJECT_BOOST = 19
DESCRIPTION_BOOST = 9


def fetch_outcomes(log: DataFrame, max_attempts: int = 6) -> DataFrame:
    """Per URL of the log: the answer (status, content), attempts and fetch times.

    Two hash aggregates with map-side combining: per (url, attempt) the latest
    row, then per URL the first attempt with a status. Repeated log rows of a
    URL are reduced before they are shuffled, so a URL logged very often does
    not gather in one task.
    """
    per_attempt = log.groupBy("url", "attempt").agg(
        F.max(F.struct("fetched_at", "status", "content", "error")).alias("last"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))
    in_range = F.col("attempt").between(1, max_attempts)
    answered = in_range & F.col("last.status").isNotNull()
    per_url = per_attempt.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("first_at").alias("first_fetched_at"),
        F.max("last_at").alias("last_fetched_at"),
        F.min(F.when(answered, F.struct("attempt", F.col("last.status").alias("status"),
                                        F.col("last.content").alias("content")))).alias("a"),
        F.max(F.when(in_range, F.struct("attempt", F.col("last.error").alias("error")))).alias("e"))
    failed = F.col("a").isNull()
    return per_url.select(
        "url", "attempts", "first_fetched_at", "last_fetched_at",
        F.col("a.status").alias("status"),
        F.when(F.col("a.status") == 200, F.col("a.content")).alias("content"),
        F.when(failed, F.concat(F.lit("no answer after all attempts: "),
                                F.coalesce(F.col("e.error"), F.lit("connection failed")))).alias("error"),
    )


def outcome_class(status: Column, content: Column) -> Column:
    return (F.when(status.isNull(), "failed")
            .when((status == 200) & (F.coalesce(content, F.lit("")) != ""), "ok")
            .when(status == 200, "empty")
            .when(status.between(300, 399), "redirect")
            .when(status.between(400, 499), "client_error")
            .when(status.between(500, 599), "server_error")
            .otherwise("other"))


def trimmed(url: Column) -> Column:
    return F.regexp_replace(url, r"(?U)^\s+|\s+$", "")


def raw_host(url: Column) -> Column:
    """Part of the trimmed URL between '://' and the next '/', '?' or the end."""
    return F.regexp_extract(trimmed(url), r"://([^/?]*)", 1)


def attach_outcomes(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every list row with its URL's status, content and error."""
    o = outcomes.select("url", F.col("status").alias("o_status"), F.col("content").alias("o_content"),
                        F.col("error").alias("o_error"), F.lit(True).alias("logged"))
    joined = pages.join(o, "url", "left")
    error = (F.when(F.col("url").isNull(), F.lit("url is NULL"))
             .when(F.col("logged").isNull(), F.lit("url has no fetch result"))
             .otherwise(F.col("o_error")))
    return joined.select(*LIST_COLUMNS, F.col("o_status").alias("status"),
                         F.col("o_content").alias("content"), error.alias("error"))


def page_parts(outcomes: DataFrame) -> DataFrame:
    """HTML pass over every URL whose answer is 200 with a non-empty body."""
    good = outcomes.where((F.col("status") == 200) & (F.coalesce(F.col("content"), F.lit("")) != ""))
    parsed = spread(good.select("url", "content")).select("url", html_page(F.col("content")).alias("h"))
    return parsed.select("url", "h.text", "h.subject", "h.description", "h.header", "h.main")


def page_words(subject: Column, description: Column, header: Column, main: Column) -> Column:
    """Subject ×19, description ×9, header and main text; ASCII letters only, collapsed."""
    text = F.concat(field_boost(subject, SUBJECT_BOOST), field_boost(description, DESCRIPTION_BOOST),
                    header, main)
    return collapse_whitespace(letters_only(text))


def page_text(fetched: DataFrame, parts: DataFrame) -> DataFrame:
    """Fetched list rows plus ``words`` (NULL without content or either region)."""
    p = parts.select("url", page_words(F.coalesce("subject", F.lit("")), F.coalesce("description", F.lit("")),
                                       F.col("header"), F.col("main")).alias("p_words"))
    joined = fetched.join(p, "url", "left")
    has_content = F.coalesce(F.col("content"), F.lit("")) != ""
    return joined.select(*fetched.columns, F.when(has_content, F.col("p_words")).alias("words"))


def guide_tokens(page_rows: DataFrame) -> DataFrame:
    """Complete rows, tokens split at single whitespace, stop words removed."""
    complete = page_rows.na.drop(how="any", subset=["guide_id", "guide_name", "page_id", "page_name", "words"])
    tok = complete.select("guide_id", "guide_name", "page_id", "page_name",
                          tokenize_whitespace(F.col("words")).alias("word_tokens"))
    return remove_stop_words(tok, "word_tokens", "tokens", GUIDE_STOP_WORDS).drop("word_tokens")


def validate_list(pages: DataFrame) -> DataFrame:
    """Distinct list rows with their copy count and the checks a fetch needs."""
    copies = pages.groupBy(*LIST_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    shared = (pages.select("page_id", "guide_id").distinct().groupBy("page_id")
              .agg(F.count(F.lit(1)).alias("guides")).where(F.col("guides") > 1)
              .select("page_id", F.lit(True).alias("shared")))
    rows = copies.join(shared, "page_id", "left")
    url = F.col("url")
    has_url = url.isNotNull()
    t = trimmed(url)
    host = raw_host(url)
    flags = {
        "url_null": url.isNull(),
        "name_null": F.col("guide_name").isNull() | F.col("page_name").isNull(),
        "url_untrimmed": has_url & (url != t),
        "not_https": has_url & ~F.lower(t).startswith("https://"),
        "host_upper": has_url & (host != F.lower(host)),
        "shared_page": F.coalesce(F.col("shared"), F.lit(False)),
    }
    out = rows.select(*LIST_COLUMNS, "copies", *[v.alias(k) for k, v in flags.items()])
    valid = (F.col("copies") == 1) & ~(F.col("url_null") | F.col("name_null") | F.col("url_untrimmed")
                                       | F.col("not_https") | F.col("host_upper") | F.col("shared_page"))
    return out.withColumn("valid", valid)


HOST_LANES = 4


def fetch_live(urls: DataFrame, transport=None, max_attempts: int = 6, pause: float = 3.0, timeout: float = 30.0,
               partitions: int | None = None, requests_a_second: float = 5.0, transport_of=None) -> DataFrame:
    """Fetch each distinct URL over HTTP from the executors, without following redirects.

    A failed connection is retried up to ``max_attempts`` times with a pause. All tasks together
    send one host at most ``requests_a_second`` (0: no limit): a host's URLs are dealt to ``HOST_LANES`` lanes, a lane stays
    in one task, and each lane keeps to its share. ``transport(url, timeout) -> (status, body)`` can be replaced, e.g. in
    tests; it raises ``OSError`` for a failed connection. ``transport_of(row)`` gives each URL a transport of its own, from
    the other columns of ``urls``; URLs must then be distinct.
    """
    transport = transport or default_transport
    n = partitions or parallelism(urls.sparkSession)
    urls = urls.where(F.col("url").isNotNull())
    urls = urls if transport_of else urls.select("url").distinct()
    lanes = (urls.withColumn("_host", F.lower(raw_host(F.col("url")))).withColumn("_order", F.xxhash64("url"))
             .withColumn("_lane", F.pmod("_order", F.lit(HOST_LANES)))
             .repartition(n, "_host", "_lane").sortWithinPartitions("_order"))
    interval = HOST_LANES / requests_a_second if requests_a_second else 0.0

    def run(batches):
        pacer = Pacer(interval)
        schema = pa.schema([("url", pa.string()), ("status", pa.int32()), ("content", pa.string()), ("error", pa.string())])
        for batch in batches:
            for row in batch.to_pylist():
                answer = fetch_with_retries(row["url"], transport_of(row) if transport_of else transport, max_attempts, pause, timeout,
                                            lambda: pacer.wait(row["_host"]))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, answer, strict=True))], schema)

    return lanes.mapInArrow(run, "url string, status int, content string, error string")


def compare_fetches(pages: DataFrame, now: DataFrame, before: DataFrame) -> DataFrame:
    """Every list row with its outcome ``now``, the status it had ``before``, and whether status and content are the same."""
    earlier = before.select("url", F.col("status").alias("logged_status"), F.col("content").alias("_logged"))
    same = F.col("status").eqNullSafe(F.col("logged_status")) & F.col("content").eqNullSafe(F.col("_logged"))
    return attach_outcomes(pages, now).join(earlier, "url", "left").select(
        *LIST_COLUMNS, "status", "content", "error", "logged_status", same.alias("same_as_log"))


def duplicate_word_pages(page_rows: DataFrame) -> DataFrame:
    """Groups of distinct page ids whose words are identical (NULL and '' skipped).

    Pages are grouped by a SHA-256 digest of their words, so the shuffle moves
    digests rather than page texts.
    """
    rows = page_rows.where(F.col("words").isNotNull() & (F.col("words") != ""))
    keyed = rows.select(F.sha2(F.col("words"), 256).alias("k"), "page_id").distinct()
    groups = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") > 1)
    shared = keyed.join(groups, "k", "left_semi")
    out = shared.groupBy("k").agg(F.array_sort(F.collect_list("page_id")).alias("page_ids"),
                                  F.count(F.lit(1)).alias("pages"))
    return out.select(F.get(F.col("page_ids"), 0).alias("first_page_id"), "page_ids", "pages")
