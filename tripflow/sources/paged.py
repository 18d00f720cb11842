"""A paginated record feed read in parallel by Spark executors.

Pages are fetched by number from a location template such as
``file:///data/feed/page-{page}.jsonl`` or an HTTP endpoint; a page holds one
JSON record per line.  Partition ``i`` of ``n`` reads pages i+1, i+1+n, ...
and stops at its first empty page, recording that page number; the first
page without records over all partitions ends the feed, and records of
later pages are dropped.  What was fetched is stored before it is searched for
that gap, so no page is asked for twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tripflow.session import run_dir

SCHEMA = "page int, line int, record string"


def fetch_page(template: str, page: int) -> list[str]:
    """Non-blank lines of one page; a missing page is empty."""
    location = template.format(page=page)
    if location.startswith("file://"):
        try:
            with open(location[len("file://"):], encoding="utf-8") as fh:
                text = fh.read()
        except FileNotFoundError:
            return []
    else:
        import urllib.error
        import urllib.request
        try:
            with urllib.request.urlopen(location, timeout=60) as resp:
                text = resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            if err.code == 404:
                return []
            raise
    return [line for line in text.splitlines() if line.strip()]


class PagedFeedReader(DataSourceReader):
    def __init__(self, options):
        self.template = options["location"]
        self.readers = int(options.get("readers", "8"))

    def partitions(self):
        return [InputPartition(i) for i in range(self.readers)]

    def fetch(self, page: int) -> list[str]:
        """The records of one page; feeds that need a login or headers override this."""
        return fetch_page(self.template, page)

    def read(self, partition):
        page = partition.value + 1
        while True:
            lines = self.fetch(page)
            if not lines:
                yield (page, None, None)
                return
            for i, line in enumerate(lines):
                yield (page, i, line)
            page += self.readers


class PagedFeedSource(DataSource):
    """``spark.read.format("paged_feed").option("location", template).load()``."""

    @classmethod
    def name(cls):
        return "paged_feed"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return PagedFeedReader(self.options)


def read_paged_feed(spark: SparkSession, location: str, readers: int = 8, source: type[DataSource] = PagedFeedSource) -> DataFrame:
    """Records of the pages before the first empty page, with page and line."""
    spark.dataSource.register(source)
    path = run_dir(spark, "pages")
    spark.read.format(source.name()).option("location", location).option("readers", readers).load().write.parquet(path)
    fetched = spark.read.parquet(path)
    first_empty = fetched.filter(F.col("record").isNull()).select(F.min("page")).scalar()
    return fetched.filter(F.col("record").isNotNull() & (F.col("page") < first_empty))


def page_report(records: DataFrame) -> DataFrame:
    """Records per page read, with the first and last record line."""
    return records.groupBy("page").agg(F.count(F.lit(1)).alias("records"),
                                       F.min("line").alias("first_line"), F.max("line").alias("last_line"))
