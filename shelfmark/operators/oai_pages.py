"""Following saved OAI-PMH ListRecords responses by their resumption tokens.

Each list starts at a good page requested without a token; the next page is
the good page of the same endpoint and set whose request token equals the
current page's resumption token (the latest fetched when several match). All
lists advance together, one page per step, as a few small joins. The state
after every step is written to a folder, so a stopped walk resumes at each
list's last page without reading earlier pages again:

* ``cursor`` — one row per list: its current page, token, records and status;
* ``visited`` — every (list, page) reached, appended per step;
* ``records`` — the record headers of each reached page, appended per step;
  the record table is their reduction by (endpoint, set_spec, oai_id), so a
  page appended twice after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.xml_records import common_page, list_records, list_records_fields, list_records_xml, parsed_once
from shelfmark.operators.dublin_core import oai_timestamp
from shelfmark.operators.sinks import VersionedTable
from shelfmark.session import ensure_checkpoint_dir, path_kind
from shelfmark.sources.tables import spread

CURSOR_COLUMNS = ["start_id", "endpoint", "set_spec", "page_id", "depth", "token", "complete_list_size",
                  "records", "status"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Good pages (status 200, well-formed, with ListRecords) and their parse.

    Pages of the common shape are parsed inside the JVM, the few others by a parser that follows namespaces.
    """
    keys = ["page_id", "endpoint", "set_spec", "request_token", "fetched_at"]
    ok = spread(pages.where((F.col("http_status") == 200) & F.col("body").isNotNull()).select(*keys, "body"))
    parsed = (ok.withColumn("_common", common_page(F.col("body")))
              .withColumn("_other", list_records(F.when(~F.col("_common"), F.col("body"))))
              .select("*", parsed_once(list_records_xml(F.when(F.col("_common"), F.col("body")))).alias("_x")))
    read = parsed.select(*keys, F.when(F.col("_common"), list_records_fields(F.col("_x"))).otherwise(F.col("_other")).alias("p"))
    return read.where(F.col("p.good")).select(
        *keys, F.col("p.token").alias("token"), F.col("p.complete_list_size").alias("complete_list_size"),
        F.col("p.records").alias("records"))


class ListWalk:
    """The walk over every saved list, with its state under ``state``."""

    def __init__(self, spark: SparkSession, pages: DataFrame, state: str):
        self.spark = spark
        self.pages = pages
        self.state = state.rstrip("/")
        self.cursor = VersionedTable(spark, f"{self.state}/cursor")

    def _read(self, name: str) -> DataFrame | None:
        path = f"{self.state}/{name}"
        return self.spark.read.parquet(path) if path_kind(self.spark, path) else None

    def _start(self) -> DataFrame:
        starts = parse_pages(self.pages.where(F.col("request_token").isNull()))
        return starts.select(F.col("page_id").alias("start_id"), "endpoint", "set_spec", "page_id",
                             F.lit(1).alias("depth"), "token", "complete_list_size", "records",
                             F.lit("active").alias("status"), "fetched_at")

    def step(self) -> bool:
        """Advance every active list by one page. Returns False when none is active."""
        cur = self.cursor.read()
        if cur is None:
            cur = self.cursor.commit(self._start().select(*CURSOR_COLUMNS, "fetched_at"))
        active = cur.where(F.col("status") == "active")
        if active.limit(1).count() == 0:
            return False
        step_no = self.cursor.latest_version()
        # Record rows of the current pages, then the pages themselves.
        recs = active.select("endpoint", "set_spec", "page_id", "fetched_at",
                             F.explode("records").alias("r"))
        recs.select("endpoint", "set_spec", "page_id", "fetched_at", "r.*",
                    F.lit(step_no).alias("step")).write.mode("append").parquet(f"{self.state}/records")
        active.select("start_id", "page_id", "depth", F.size("records").alias("n_records"),
                      F.lit(step_no).alias("step")).write.mode("append").parquet(f"{self.state}/visited")
        visited = self._read("visited").select("start_id", "page_id").distinct()
        # Candidate next pages: only pages requested with a current token are read.
        moving = active.where(F.coalesce(F.col("token"), F.lit("")) != "")
        wanted = self.pages.join(
            moving.select("endpoint", "set_spec", F.col("token").alias("request_token")).distinct(),
            ["endpoint", "set_spec", "request_token"], "left_semi")
        good = parse_pages(wanted)
        best = good.groupBy("endpoint", "set_spec", "request_token").agg(
            F.max(F.struct("fetched_at", "page_id", "token", "complete_list_size", "records")).alias("n"))
        nxt = moving.select("start_id", "endpoint", "set_spec", "depth", F.col("token").alias("request_token")).join(
            best, ["endpoint", "set_spec", "request_token"], "left")
        seen = visited.select("start_id", F.col("page_id").alias("next_id"), F.lit(True).alias("seen"))
        nxt = nxt.withColumn("next_id", F.col("n.page_id")).join(seen, ["start_id", "next_id"], "left")
        moved = nxt.select(
            "start_id", "endpoint", "set_spec",
            F.col("next_id").alias("page_id"), (F.col("depth") + 1).alias("depth"),
            F.col("n.token").alias("token"), F.col("n.complete_list_size").alias("complete_list_size"),
            F.col("n.records").alias("records"),
            F.when(F.col("next_id").isNull() | F.col("seen").isNotNull(), F.lit("incomplete"))
            .otherwise(F.lit("active")).alias("status"),
            F.col("n.fetched_at").alias("fetched_at"))
        # A list that ended keeps its last page; a dangling or repeating one ends there too.
        ended = active.where(F.coalesce(F.col("token"), F.lit("")) == "").withColumn("status", F.lit("complete"))
        stopped = moved.where(F.col("status") == "incomplete").select("start_id").join(
            active, "start_id").withColumn("status", F.lit("incomplete"))
        advancing = moved.where(F.col("status") == "active")
        done = cur.where(F.col("status") != "active")
        cols = CURSOR_COLUMNS + ["fetched_at"]
        new = (done.select(*cols).unionByName(ended.select(*cols)).unionByName(stopped.select(*cols))
               .unionByName(advancing.select(*cols)))
        self.cursor.commit(new)
        return True

    def run(self, max_steps: int | None = None) -> bool:
        """Step until every list has ended (True) or ``max_steps`` were taken (False)."""
        steps = 0
        while max_steps is None or steps < max_steps:
            if not self.step():
                return True
            steps += 1
        cur = self.cursor.read()
        return cur is not None and cur.where(F.col("status") == "active").limit(1).count() == 0

    def record_table(self) -> DataFrame:
        """One row per (endpoint, set_spec, oai_id): latest datestamp, then page fetched
        last, then later position on the page."""
        recs = self._read("records")
        if recs is None:
            return self.spark.createDataFrame(
                [], "endpoint string, set_spec string, oai_id string, datestamp timestamp, deleted boolean, title string")
        recs = recs.where(F.col("oai_id").isNotNull()).withColumn("ts", oai_timestamp(F.col("datestamp")))
        best = recs.groupBy("endpoint", "set_spec", "oai_id").agg(
            F.max(F.struct("ts", "fetched_at", "pos", "deleted", "title")).alias("w"))
        return best.select("endpoint", "set_spec", "oai_id", F.col("w.ts").alias("datestamp"),
                           F.col("w.deleted").alias("deleted"), F.col("w.title").alias("title"))


def successors(good: DataFrame) -> DataFrame:
    """(page_id, next_id): the page each good page's resumption token leads to."""
    cands = good.groupBy("endpoint", "set_spec", "request_token").agg(
        F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("next_id"))
    moving = good.where(F.coalesce(F.col("token"), F.lit("")) != "").select(
        "page_id", "endpoint", "set_spec", F.col("token").alias("request_token"))
    return moving.join(cands, ["endpoint", "set_spec", "request_token"]).select("page_id", "next_id")


def reach_by_doubling(good: DataFrame) -> DataFrame:
    """(start_id, page_id, d): every page a list reaches and its first-visit distance.

    Pointer doubling: after round ``k`` every page within ``2**k`` steps of a
    start is known, so a list of ``n`` pages needs about log2(n) rounds of two
    small joins. A round that adds no page ends the walk for every list; a
    cycle just stops adding pages.
    """
    ensure_checkpoint_dir(good.sparkSession)
    jump = successors(good)
    reach = good.where(F.col("request_token").isNull()).select(
        F.col("page_id").alias("start_id"), "page_id", F.lit(0).cast("long").alias("d"))
    reach = reach.checkpoint()
    known = reach.count()
    step = 1
    while True:
        ext = reach.join(jump, "page_id").select("start_id", F.col("next_id").alias("page_id"),
                                                  (F.col("d") + F.lit(step)).alias("d"))
        grown = reach.unionByName(ext).groupBy("start_id", "page_id").agg(F.min("d").alias("d")).checkpoint()
        total = grown.count()
        if total == known:
            return grown
        reach, known = grown, total
        j2 = jump.select(F.col("page_id").alias("next_id"), F.col("next_id").alias("next2"))
        jump = jump.join(j2, "next_id").select("page_id", F.col("next2").alias("next_id")).checkpoint()
        step *= 2


def replay_records(good: DataFrame, reach: DataFrame) -> DataFrame:
    """Records of every reached page, one per (endpoint, set_spec, oai_id): latest
    datestamp, then page fetched last, then later position."""
    pages = reach.select("page_id").distinct()
    recs = good.join(pages, "page_id", "left_semi").select(
        "endpoint", "set_spec", "fetched_at", F.explode("records").alias("r"))
    recs = recs.select("endpoint", "set_spec", "fetched_at", "r.*").where(F.col("oai_id").isNotNull())
    recs = recs.withColumn("ts", oai_timestamp(F.col("datestamp")))
    best = recs.groupBy("endpoint", "set_spec", "oai_id").agg(
        F.max(F.struct("ts", "fetched_at", "pos", "deleted", "title")).alias("w"))
    return best.select("endpoint", "set_spec", "oai_id", F.col("w.ts").alias("datestamp"),
                       F.col("w.deleted").alias("deleted"), F.col("w.title").alias("title"))


def chain_summary(good: DataFrame, reach: DataFrame) -> DataFrame:
    """Per list start: pages and records reached, whether the list ended at its end,
    and the size the first page declared."""
    info = good.select("page_id", F.size("records").alias("n"),
                       (F.coalesce(F.col("token"), F.lit("")) == "").alias("ends"))
    walked = reach.join(info, "page_id")
    per = walked.groupBy("start_id").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("n").alias("records"),
        F.max(F.struct("d", "ends"))["ends"].alias("complete"))
    starts = good.where(F.col("request_token").isNull()).select(
        F.col("page_id").alias("start_id"), "endpoint", "set_spec", F.trim(F.col("complete_list_size")).alias("cls"))
    declared = F.when(F.col("cls").rlike(r"^[+-]?\d+$"), F.col("cls").try_cast("bigint"))
    return starts.join(per, "start_id").select(
        F.col("start_id").alias("first_page_id"), "endpoint", "set_spec",
        F.col("pages").cast("bigint").alias("pages"), F.col("records").cast("bigint").alias("records"),
        "complete", declared.alias("declared_size"))
