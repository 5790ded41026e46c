"""Link-graph jobs against a brute-force Python walk of the same pages."""

import collections
import os

import pyarrow.parquet as pq

from pagetables.functions.html import Selector, parse_html
from pagetables.operators import links
from pagetables.plans import queries as q
from pagetables.sources.tables import CrawlTables

A = Selector("a[href]")


def graph(folder):
    pages = pq.read_table(os.path.join(folder, "site_pages.parquet")).to_pylist()
    current = {}
    for r in pages:
        b = current.get(r["url"])
        if b is None or (r["fetched_at"], r["fetch_id"]) > (b["fetched_at"], b["fetch_id"]):
            current[r["url"]] = r
    base = {r["site_id"]: r["base_url"] for r in pq.read_table(os.path.join(folder, "sites.parquet")).to_pylist()}
    edges = collections.Counter()
    for url, r in current.items():
        if r["status"] == 200 and r["html"] is not None:
            for a in A.select(parse_html(r["html"])):
                edges[(url, base[r["site_id"]] + a.attrs["href"])] += 1
    return current, edges


def test_links_inlinks_dangling_and_reach(spark, sf001):
    current, edges = graph(sf001)
    t = CrawlTables(spark, sf001)
    assert {(r.source_url, r.target_url): r.links for r in links.page_links(t.site_pages, t.sites).collect()} \
        == dict(edges)
    inl = collections.defaultdict(set)
    for s, d in edges:
        if s != d and d in current:
            inl[d].add(s)
    got = {r.url: (r.inlinks, r.sites) for r in links.inlink_counts(t.site_pages, t.sites).collect()}
    assert got == {u: (len(s), len({current[x]["site_id"] for x in s})) for u, s in inl.items()}
    dangling = {(s, d) for s, d in edges if d not in current}
    assert {(r.source_url, r.target_url) for r in links.dangling_links(t.site_pages, t.sites).collect()} == dangling
    seeds = {r["seed_url"] for r in pq.read_table(os.path.join(sf001, "crawl_seeds.parquet")).to_pylist()
             if r["enabled"]}
    depth = {u: 0 for u in seeds if u in current}
    frontier, d = list(depth), 0
    while frontier:
        d += 1
        nxt = []
        for u in frontier:
            r = current[u]
            if r["status"] == 200 and r["html"] is not None:
                for (s, tgt) in edges:
                    if s == u and tgt in current and tgt not in depth:
                        depth[tgt] = d
                        nxt.append(tgt)
        frontier = nxt
    got = {r.url: r.depth for r in q.reachable_pages_job(spark, sf001).collect()}
    assert got == depth
