"""Readers for the crawl tables.

Every reader takes the folder holding the tables as an argument; nothing here
knows where data lives.  Reads are lazy Parquet scans, so Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SITE_PAGES = "site_pages"
ARCHIVED_PAGES = "archived_pages"
CRAWL_SEEDS = "crawl_seeds"
SITES = "sites"
COURSE_HISTORY = "course_history"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class CrawlTables:
    """The crawl tables of one data folder, read on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache = {}

    def _get(self, name):
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def site_pages(self) -> DataFrame:
        return self._get(SITE_PAGES)

    @property
    def archived_pages(self) -> DataFrame:
        """Older fetches moved out of the fetch log, with the same columns."""
        return self._get(ARCHIVED_PAGES)

    @property
    def crawl_seeds(self) -> DataFrame:
        return self._get(CRAWL_SEEDS)

    @property
    def sites(self) -> DataFrame:
        return self._get(SITES)

    @property
    def course_history(self) -> DataFrame:
        return self._get(COURSE_HISTORY)

    def site_pages_stream(self) -> DataFrame:
        """The fetch log read as a stream of files (a glob over the table's file)."""
        path = table_path(self.data_dir, SITE_PAGES)
        glob = path[:-1] + "[" + path[-1] + "]"
        return self.spark.readStream.schema(self.site_pages.schema).parquet(glob)


def as_fetch_log(pages: DataFrame, site_id: int | None = None) -> DataFrame:
    """Give a plain page snapshot the fetch-log columns the operators expect.

    A snapshot of (url, html) rows — for example one page per URL with no response
    metadata — gets status 200, a fetch_id (``page_id`` when present, else a hash of
    the URL), a constant fetched_at and the given site_id.  Columns already present
    are kept as they are.
    """
    out = pages
    if "status" not in out.columns:
        out = out.withColumn("status", F.lit(200))
    if "fetch_id" not in out.columns:
        out = out.withColumn("fetch_id", F.col("page_id").cast("bigint") if "page_id" in out.columns
                             else F.xxhash64("url"))
    if "fetched_at" not in out.columns:
        out = out.withColumn("fetched_at", F.lit("1970-01-01 00:00:00").cast("timestamp"))
    if "site_id" not in out.columns:
        out = out.withColumn("site_id", F.lit(site_id).cast("bigint"))
    return out
