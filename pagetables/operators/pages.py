"""Operators over the fetch log: the current page of each URL and parsing it.

The fetch log holds every response, re-fetches and duplicate deliveries included.
The *current page* of a URL is its fetch with the latest ``fetched_at``, ties going
to the larger ``fetch_id``; rows equal in ``fetch_id`` are copies of one delivery.

HTML is by far the widest column.  It is read once and parsed where it is scanned:
``parsed_fetches`` replaces each body by the few strings that the jobs need, and only
that narrow result is shuffled, stored and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.functions.text import is_usable_page
from pagetables.session import checkpoint_root, work_path


def current_pages(pages: DataFrame, extra: dict[str, Column] | None = None,
                  with_fetches: bool = True, with_usable: bool = True) -> DataFrame:
    """One row per URL: its current fetch and how many distinct fetches it had.

    Columns: url, fetch_id, site_id, fetched_at, status, [usable], [extra...], [fetches].
    ``extra`` maps names to per-fetch expressions (for example the page length) that
    are carried along with the winning fetch; they must be narrow.  ``usable`` is taken from the column of that name if ``pages`` has
    one, as parsed fetches do.  Otherwise it needs to know whether the body is NULL, which
    reads the body column; leave it out when it is not needed.
    """
    extra = extra or {}
    fields = [F.col("fetched_at"), F.col("fetch_id"), F.col("site_id"), F.col("status")]
    if with_usable:
        fields.append(F.col("usable") if "usable" in pages.columns else is_usable_page().alias("usable"))
    fields += [e.alias(n) for n, e in extra.items()]
    aggs = [F.max(F.struct(*fields)).alias("c")]
    if with_fetches:
        aggs.append(F.count_distinct("fetch_id").alias("fetches"))
    out = pages.groupBy("url").agg(*aggs)
    cols = ["url", "c.fetch_id", "c.site_id", "c.fetched_at", "c.status"] + (["c.usable"] if with_usable else [])
    cols += [f"c.{n}" for n in extra]
    if with_fetches:
        cols.append("fetches")
    return out.select(*cols)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and cut its lineage with a reliable checkpoint.

    Used for small results that several later steps read (URL sets, page keys,
    classified index entries, course rows, distinct headers, course details).  The checkpoint lives in the
    session's shared checkpoint folder, so it survives executor loss, and later plans
    start from it instead of re-planning (and re-running) the chain that produced it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def url_set(df: DataFrame, column: str = "url") -> DataFrame:
    """Distinct non-NULL values of a URL column, named ``url``."""
    return df.select(F.col(column).alias("url")).where(F.col("url").isNotNull()).distinct()


def parsed_fetches(pages: DataFrame, extractor) -> DataFrame:
    """Every distinct fetch with its body replaced by the extractor's struct.

    Columns: url, fetch_id, site_id, fetched_at, status, usable, parsed (NULL for a fetch
    that is not usable).  Fetches are dealt out by id first, so that parsing uses all cores
    however few files or row groups hold the pages.  The number of parts is given, as Spark would
    else merge them by their compressed size, which says little about the time to parse them.
    """
    spark = pages.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * spark.sparkContext.defaultParallelism)
    body = F.when(F.col("status") == 200, F.col("html"))
    keys = ["url", "fetch_id", "site_id", "fetched_at", "status"]
    dealt = pages.select(*keys, is_usable_page().alias("usable"), body.alias("body")).repartition(parts, "fetch_id")
    # Copies of a delivery are together by now, so they are dropped without another shuffle and parsed once.
    return dealt.dropDuplicates(["fetch_id"]).select(*keys, "usable", extractor(F.col("body")).alias("parsed"))


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read again.

    For results too large for a checkpoint: later readers take only the columns they need.
    """
    path = work_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current_fetches(fetches: DataFrame) -> DataFrame:
    """The rows of ``parsed_fetches`` that are the current page of their URL, if usable."""
    keys = current_pages(fetches, with_fetches=False).where("usable").select("url", "fetch_id")
    return fetches.join(keys, ["url", "fetch_id"], "left_semi")


def parsed_current_pages(pages: DataFrame, extractor) -> DataFrame:
    """The current usable page of each URL, parsed: the columns of ``parsed_fetches``."""
    return current_fetches(stored(parsed_fetches(pages, extractor), "fetches"))
