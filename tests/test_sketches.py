"""Approximate jobs stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from pagetables.operators.crawl import approx_distinct_urls, approx_page_size_quantiles
from pagetables.operators.pages import current_pages
from pagetables.sources.tables import CrawlTables


def test_distinct_url_estimate_bounds(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        pages = CrawlTables(spark, f"{data_root}/{folder}").site_pages
        exact = pages.groupBy("site_id", F.to_date("fetched_at").alias("day")).agg(
            F.count_distinct("url").alias("exact"), F.count_distinct("fetch_id").alias("f"))
        got = approx_distinct_urls(pages).join(exact, ["site_id", "day"], "full").collect()
        for r in got:
            assert r.fetches == r.f
            if r.exact <= 100:
                assert r.url_estimate == r.exact
            assert abs(r.url_estimate - r.exact) <= 0.05 * r.exact


def test_size_quantiles_rank_bounds(spark, data_root):
    pages = CrawlTables(spark, f"{data_root}/sf0.1").site_pages
    sizes = {}
    for r in current_pages(pages, extra={"chars": F.length("html")}, with_fetches=False).where("usable").collect():
        sizes.setdefault(r.site_id, []).append(r.chars)
    for r in approx_page_size_quantiles(pages).collect():
        values = sorted(sizes[r.site_id])
        n = len(values)
        assert r.pages == n
        for q, v in ((0.5, r.p50_chars), (0.95, r.p95_chars)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
