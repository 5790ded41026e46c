"""The crawl's link graph: links of stored pages, in-links, dangling links, reachability.

A link is an ``a`` element with an ``href`` in a URL's current usable page (text in
comments and scripts is not markup, so links there do not count); its target is
the page's site base URL followed directly by the href, never resolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions.extract import AllAttributes, FirstText, page_extractor
from pagetables.functions.text import strip_text
from pagetables.operators.pages import current_pages, materialize, parsed_current_pages


def page_titles(pages: DataFrame) -> DataFrame:
    """Title and first h1 text of every current usable page."""
    extractor = page_extractor(title=FirstText("title"), h1=FirstText("h1"))
    parsed = parsed_current_pages(pages.select("fetch_id", "url", "site_id", "fetched_at", "status", "html"),
                                  extractor)
    return parsed.select("url", "site_id", strip_text("parsed.title").alias("title"),
                         strip_text("parsed.h1").alias("h1"))


def link_elements(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per link element: source_url, source_site_id, target_url."""
    extractor = page_extractor(hrefs=AllAttributes("a[href]", "href"))
    parsed = parsed_current_pages(pages.select("fetch_id", "url", "site_id", "fetched_at", "status", "html"),
                                  extractor)
    links = parsed.select(F.col("url").alias("source_url"), "site_id",
                          F.explode(F.col("parsed.hrefs")).alias("href"))
    links = links.join(sites.select("site_id", "base_url"), "site_id", "left")
    return links.select("source_url", F.col("site_id").alias("source_site_id"),
                        F.concat("base_url", "href").alias("target_url"))


def page_links(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct (source_url, target_url) with the number of link elements."""
    return link_elements(pages, sites).groupBy("source_url", "target_url").agg(F.count(F.lit(1)).alias("links"))


def _edges(pages: DataFrame, sites: DataFrame) -> DataFrame:
    return link_elements(pages, sites).select("source_url", "source_site_id", "target_url").distinct()


def stored_urls(pages: DataFrame) -> DataFrame:
    return pages.select("url").distinct()


def inlink_counts(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Per stored URL: distinct other stored pages linking to it, and their sites.

    Links are counted before they meet the stored URLs, so a page that every other one
    links to is a single row in that join.
    """
    e = _edges(pages, sites).where(F.col("source_url") != F.col("target_url"))
    per_site = e.groupBy(F.col("target_url").alias("url"), "source_site_id").agg(F.count("*").alias("pages"))
    counts = per_site.groupBy("url").agg(F.sum("pages").alias("inlinks"), F.count("source_site_id").alias("sites"))
    return counts.join(stored_urls(pages), "url", "left_semi")


def dangling_links(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Links whose target has no row at all in the fetch log."""
    e = _edges(pages, sites)
    return e.join(stored_urls(pages), e.target_url == F.col("url"), "left_anti").select(
        "source_url", "target_url", F.col("source_site_id").alias("site_id"))


def reachable_pages(pages: DataFrame, sites: DataFrame, seed_urls: DataFrame,
                    checkpoint: bool = True) -> DataFrame:
    """Breadth-first closure of the link graph from the seeds, with fewest steps.

    Depth 0 holds the seed URLs that have a row in the fetch log.  Each round joins
    the newest frontier with the edges of usable pages and keeps targets that are
    stored and not reached yet; rounds stop when a frontier is empty.  The loop runs
    on the driver but only decides whether to go on: every round is a distributed
    join, and the reached set is checkpointed each round to cut its lineage.
    """
    stored = stored_urls(pages)
    edges = _edges(pages, sites).join(stored, F.col("target_url") == F.col("url"), "left_semi")
    # Partitioned by source once: every round then shuffles only the frontier.
    edges = edges.select("source_url", "target_url").repartition("source_url")
    if checkpoint:
        edges = edges.checkpoint()
    reached = seed_urls.select("url").join(stored, "url", "left_semi").distinct().withColumn("depth", F.lit(0))
    if checkpoint:
        reached = reached.checkpoint()
    frontier = reached
    depth = 0
    while True:
        depth += 1
        step = (frontier.join(edges, frontier.url == edges.source_url)
                .select(F.col("target_url").alias("url")).distinct()
                .join(reached, "url", "left_anti").withColumn("depth", F.lit(depth)))
        step = step.checkpoint() if checkpoint else step.persist()
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        if checkpoint:
            reached = reached.checkpoint()
        frontier = step
    cur = current_pages(pages, with_fetches=False)
    return reached.join(cur.select("url", "site_id", "usable"), "url", "left").select(
        "url", F.col("depth").cast("int").alias("depth"), "site_id", "usable")


def page_rank(pages: DataFrame, sites: DataFrame, follow: float = 0.85, exact: float = 1e-6) -> DataFrame:
    """(url, score) of every usable current page: the share of time that a random reader spends there.

    The reader follows one of a page's links with probability ``follow``, and else, or from a page
    without links, goes to any page.  Scores are in proportion to the weight that arrives if
    every page sends 1 along its links, each step keeping the share ``follow``.  Late steps shrink by that share alone,
    so the rest of the sum is known once they do, within ``exact`` of every page's score.
    """
    usable = current_pages(pages, with_fetches=False).where("usable").select("url")
    links = _edges(pages, sites).where("source_url <> target_url").select("source_url", "target_url")
    links = links.join(usable.select(F.col("url").alias("source_url")), "source_url", "left_semi").join(usable, F.col("target_url") == F.col("url"), "left_semi")
    each = links.groupBy("source_url").agg(F.count("*").alias("links"))
    # Partitioned by source once: every step then shuffles only the weights.
    links = materialize(links.join(each, "source_url").select("source_url", "target_url", (follow / F.col("links")).alias("share")).repartition("source_url"))
    state = materialize(usable.select("url", F.lit(1.0).alias("total"), F.lit(1.0).alias("last"), F.lit(1.0).alias("off")))
    while (state.agg(F.max(F.col("off") / F.col("total"))).first()[0] or 0) > exact:
        sent = links.join(state, F.col("source_url") == F.col("url")).groupBy("target_url").agg(F.sum(F.col("share") * F.col("last")).alias("sent"))
        new = F.coalesce("sent", F.lit(0.0))
        state = materialize(state.join(sent, F.col("url") == F.col("target_url"), "left").select(
            "url", (F.col("total") + new).alias("total"), new.alias("last"), F.abs(new - follow * F.col("last")).alias("off")))
    weight = F.col("total") + F.col("last") * follow / (1 - follow)
    whole = state.agg(F.sum(weight)).first()[0]
    return state.select("url", (weight / F.lit(whole)).alias("score"))


def unreached_pages(pages: DataFrame, reached: DataFrame) -> DataFrame:
    """Stored usable pages no chain of links from a seed reaches, by kind of URL."""
    cur = current_pages(pages, with_fetches=False).where("usable")
    out = cur.join(reached.select("url"), "url", "left_anti")
    kind = (F.when(F.col("url").contains("/subject/"), "course")
            .when(F.col("url").contains("/program/"), "program").otherwise("other"))
    return out.select("url", "site_id", kind.alias("kind"))
