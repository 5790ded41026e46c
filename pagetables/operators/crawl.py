"""Reports over the raw fetch log: current snapshot, failures, duplicates, freshness.

These read only narrow columns of ``site_pages`` unless a report needs the body, and
then only a per-fetch number or digest of it (length, a closing-tag test, SHA-256)
computed in the scan, so HTML is never shuffled.  A fetch delivered twice is one
fetch: rows equal in ``fetch_id`` are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions.text import usable_page
from pagetables.operators.pages import current_pages

SECONDS_PER_DAY = 86_400


def current_page_snapshot(pages: DataFrame) -> DataFrame:
    """Latest fetch of every URL with its number of distinct fetches."""
    return current_pages(pages, with_usable=False).select(
        "url", "fetch_id", "site_id", "fetched_at", "status", "fetches")


CURRENT_PAGES_SQL = """
SELECT url, fetch_id, site_id, fetched_at, status, fetches FROM (
  SELECT url, fetch_id, site_id, fetched_at, status,
         count(DISTINCT fetch_id) OVER (PARTITION BY url) AS fetches,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM site_pages) WHERE rn = 1
"""


def fetch_failures(pages: DataFrame) -> DataFrame:
    """URLs whose current fetch is not a usable page, with its status and error."""
    cur = current_pages(pages, extra={"error": F.col("error")}, with_fetches=False)
    return cur.where(~F.col("usable")).select("url", "site_id", "fetched_at", "status", "error")


FETCH_FAILURES_SQL = """
SELECT url, site_id, fetched_at, status, error FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM site_pages) WHERE rn = 1 AND (status IS NULL OR status <> 200 OR html IS NULL)
"""


def duplicate_fetches(pages: DataFrame) -> DataFrame:
    """Fetches delivered more than once, and whether the copies are identical.

    Copies are compared on every column; the body through its SHA-256 digest, so
    only 32 bytes per row cross the shuffle.
    """
    row = F.struct(F.col("fetch_id"), F.col("url"), F.col("site_id"), F.col("fetched_at"), F.col("status"),
                   F.col("content_type"), F.col("error"), F.sha2(F.col("html"), 256).alias("body"),
                   F.col("html").isNull().alias("no_body"))
    g = pages.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"),
        F.max(F.struct("fetched_at", "url", "site_id")).alias("latest"))
    return g.where(F.col("copies") > 1).select(
        "fetch_id",
        F.col("latest.url").alias("url"), F.col("latest.site_id").alias("site_id"),
        "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))


DUPLICATE_FETCHES_SQL = """
SELECT fetch_id, arg_max(url, fetched_at) AS url, arg_max(site_id, fetched_at) AS site_id,
       count(*) AS copies,
       count(DISTINCT (url, site_id, fetched_at, status, content_type, error, html)) = 1 AS identical
FROM site_pages GROUP BY fetch_id HAVING count(*) > 1
"""


def truncated_pages(pages: DataFrame) -> DataFrame:
    """Current usable pages whose body has no closing html tag (any case)."""
    cur = current_pages(pages, extra={
        "html_chars": F.length("html"),
        "closed": F.col("html").rlike("(?i)</html>"),
    }, with_fetches=False)
    return cur.where(F.col("usable") & ~F.col("closed")).select("url", "site_id", "fetched_at", "html_chars")


TRUNCATED_PAGES_SQL = """
SELECT url, site_id, fetched_at, CAST(length(html) AS INTEGER) AS html_chars FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM site_pages) WHERE rn = 1 AND status = 200 AND html IS NOT NULL
  AND strpos(lower(html), '</html>') = 0
"""


def stale_pages(pages: DataFrame, max_age_days: int = 30) -> DataFrame:
    """URLs whose last good fetch is older than ``max_age_days`` before the log's newest fetch."""
    newest = pages.select(F.max("fetched_at")).scalar()
    per_url = pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "fetch_id", "site_id")).alias("c"),
        F.max(F.when(usable_page(), F.col("fetched_at"))).alias("last_ok_at"))
    age_seconds = F.unix_micros(newest) - F.unix_micros(F.col("last_ok_at"))
    return per_url.where(
        F.col("last_ok_at").isNull() | (age_seconds > F.lit(max_age_days * SECONDS_PER_DAY * 1_000_000))
    ).select("url", F.col("c.site_id").alias("site_id"), "last_ok_at",
             F.floor(age_seconds / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int").alias("age_days"))


STALE_PAGES_SQL = """
WITH t AS (SELECT max(fetched_at) AS newest FROM site_pages),
u AS (
  SELECT url, arg_max(site_id, (fetched_at, fetch_id)) AS site_id,
         max(CASE WHEN status = 200 AND html IS NOT NULL THEN fetched_at END) AS last_ok_at
  FROM site_pages GROUP BY url)
SELECT url, site_id, last_ok_at,
       CAST(floor((epoch_us(newest) - epoch_us(last_ok_at)) / 86400000000.0) AS INTEGER) AS age_days
FROM u, t
WHERE last_ok_at IS NULL OR epoch_us(newest) - epoch_us(last_ok_at) > 30 * 86400000000
"""


def good_fetches(pages: DataFrame) -> DataFrame:
    """Rows of usable fetches; copies of one delivery remain, so count distinct fetch_id."""
    return pages.where(usable_page())


def recrawl_changes(pages: DataFrame) -> DataFrame:
    """URLs with two or more good fetches: did the body change between them?

    Bodies are compared by SHA-256 digest computed in the scan.
    """
    g = good_fetches(pages).select("url", "fetch_id", "fetched_at", F.sha2("html", 256).alias("body"))
    out = g.groupBy("url").agg(
        F.count_distinct("fetch_id").alias("good_fetches"),
        F.count_distinct("body").alias("distinct_bodies"),
        F.min("fetched_at").alias("first_ok_at"), F.max("fetched_at").alias("last_ok_at"))
    return out.where(F.col("good_fetches") >= 2).withColumn("changed", F.col("distinct_bodies") > 1)


RECRAWL_CHANGES_SQL = """
SELECT url, count(DISTINCT fetch_id) AS good_fetches, count(DISTINCT html) AS distinct_bodies,
       min(fetched_at) AS first_ok_at, max(fetched_at) AS last_ok_at,
       count(DISTINCT html) > 1 AS changed
FROM site_pages WHERE status = 200 AND html IS NOT NULL
GROUP BY url HAVING count(DISTINCT fetch_id) >= 2
"""


def _one_row_per_fetch(pages: DataFrame, *cols) -> DataFrame:
    return pages.select("fetch_id", *cols).dropDuplicates(["fetch_id"])


def crawl_health_daily(pages: DataFrame) -> DataFrame:
    """Per site and UTC day: fetches by status class, transport failures and distinct URLs."""
    f = _one_row_per_fetch(pages, "url", "site_id", "fetched_at", "status")
    s = F.col("status")

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).alias

    return f.groupBy("site_id", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("fetches"),
        n(s == 200)("ok"),
        n(s.between(300, 399))("redirects"),
        n(s.between(400, 499))("client_errors"),
        n(s.between(500, 599))("server_errors"),
        n(s.isNull())("transport_failures"),
        n(s.isNotNull() & (s != 200) & ~s.between(300, 599))("other"),
        F.count_distinct("url").alias("urls"),
    )


CRAWL_HEALTH_DAILY_SQL = """
WITH f AS (SELECT fetch_id, any_value(url) AS url, any_value(site_id) AS site_id,
                  any_value(fetched_at) AS fetched_at, any_value(status) AS status
           FROM site_pages GROUP BY fetch_id)
SELECT site_id, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS fetches,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirects,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status IS NULL) AS transport_failures,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200 AND NOT status BETWEEN 300 AND 599) AS other,
       count(DISTINCT url) AS urls
FROM f GROUP BY 1, 2
"""


def approx_distinct_urls(pages: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Per site and UTC day: exact distinct fetches and a theta-sketch URL estimate.

    A theta sketch is exact while a group has fewer distinct values than its 2^lg
    nominal entries and has relative standard error ~1/sqrt(2^lg) beyond (0.8% for
    lg=14); sketches merge map-side, so a hot site costs no more than a cold one.
    """
    f = _one_row_per_fetch(pages, "url", "site_id", "fetched_at")
    return f.groupBy("site_id", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.theta_sketch_estimate(F.theta_sketch_agg("url", lg_nom_entries)).cast("double").alias("url_estimate"))


def approx_page_size_quantiles(pages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per site: approximate median and 95th percentile of current usable page length.

    ``percentile_approx`` keeps a mergeable quantile summary with rank error at most
    pages / accuracy, and returns values that occur in the data.
    """
    cur = current_pages(pages, extra={"chars": F.length("html")}, with_fetches=False).where("usable")
    q = F.percentile_approx("chars", [0.5, 0.95], accuracy)
    return cur.groupBy("site_id").agg(F.count(F.lit(1)).alias("pages"), q.alias("q")).select(
        "site_id", "pages", F.col("q")[0].cast("int").alias("p50_chars"), F.col("q")[1].cast("int").alias("p95_chars"))
