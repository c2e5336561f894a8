"""A Spark data source that harvests an OAI-PMH repository.

``spark.read.format("oai").option("endpoint", url).option("setlist", "a,b")``
lists each set's records (``verb=ListRecords``, default) or the repository's
sets (``verb=ListSets``), following resumption tokens. Each set is one input
partition, so sets are harvested in parallel; within a set the pages follow
one another. Rows have the envelope shape: exactly one of ``record``, ``set``
and ``error`` is set. A page that cannot be fetched is retried, then reported
as an error row and the set's list ends there.
"""

from __future__ import annotations

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from shelfmark.sources.oai_protocol import follow_list
from shelfmark.sources.tables import ENVELOPE_SCHEMA


class OaiHarvest(DataSource):
    """Options: endpoint, setlist (comma-separated), verb, metadataPrefix, retries, pause."""

    @classmethod
    def name(cls):
        return "oai"

    def schema(self):
        return ENVELOPE_SCHEMA

    def reader(self, schema):
        return OaiReader(self.options, self)

    def fetch(self, url: str, timeout: float) -> tuple[int, str]:
        """One GET of a protocol request; returns (status, body)."""
        from shelfmark.sources.http import default_transport

        return default_transport(url, timeout)


class OaiReader(DataSourceReader):
    def __init__(self, options, source):
        self.options = dict(options)
        self.source = source

    def partitions(self):
        sets = [s.strip() for s in self.options.get("setlist", "").split(",") if s.strip()]
        return [InputPartition(s) for s in (sets or [""])]

    def read(self, partition):
        endpoint, set_spec = self.options["endpoint"], partition.value
        first = {"verb": self.options.get("verb", "ListRecords")}
        if first["verb"] == "ListRecords":
            first["metadataPrefix"] = self.options.get("metadataPrefix", "oai_dc")
            if set_spec:
                first["set"] = set_spec
        pages = follow_list(self.source.fetch, endpoint, first, attempts=int(self.options.get("retries", "3")) + 1,
                            pause=float(self.options.get("pause", "3")), timeout=float(self.options.get("timeout", "60")))
        for page in pages:
            row = (set_spec, endpoint, page.fetched_at, page.number)
            for item in page.items:
                if first["verb"] == "ListRecords":
                    yield *row, (item.id, item.document, item.set_ids or None), None, None
                else:
                    yield *row, None, (item.id, item.document), None
            if page.error:
                yield *row, None, None, (*page.error, page.url)


def register(spark) -> None:
    """Make ``format("oai")`` available in this session."""
    spark.dataSource.register(OaiHarvest)
