"""Page scores, crawl sessions, change rates and main texts against plain Python models."""

import collections
import datetime as dt
import html
import math
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from pagetables.operators.boilerplate import boilerplate_blocks, main_texts
from pagetables.operators.links import page_links, page_rank
from pagetables.operators.recrawl import recrawl_schedule
from pagetables.plans import queries as q
from pagetables.sources.tables import CrawlTables
from pagetables.streaming import jobs
from test_catalog_bruteforce import rows

FOLDERS = pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])


def current_usable(folder):
    current = {}
    for r in rows(folder, "site_pages"):
        if r["url"] not in current or (r["fetched_at"], r["fetch_id"]) > (current[r["url"]]["fetched_at"], current[r["url"]]["fetch_id"]):
            current[r["url"]] = r
    return {url: r for url, r in current.items() if r["status"] == 200 and r["html"] is not None}


def exact_scores(urls, links):
    place, n = {url: i for i, url in enumerate(urls)}, len(urls)
    moves = np.zeros((n, n))
    for a, b in links:
        if a in place and b in place and a != b:
            moves[place[a], place[b]] = 1
    out = moves.sum(1, keepdims=True)
    moves = np.where(out > 0, 0.85 * moves / np.maximum(out, 1) + 0.15 / n, 1 / n)
    return dict(zip(urls, np.linalg.solve(np.vstack([(moves.T - np.eye(n))[1:], np.ones(n)]), np.eye(n)[-1])))


@FOLDERS
def test_page_scores_equal_the_matrix_solution(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    tables = CrawlTables(spark, folder)
    links = {(r.source_url, r.target_url) for r in page_links(tables.site_pages, tables.sites).collect()}
    expected = exact_scores(sorted(current_usable(folder)), links)
    found = {r.url: r.score for r in page_rank(tables.site_pages, tables.sites).collect()}
    assert found.keys() == expected.keys() and sum(found.values()) == pytest.approx(1)
    assert all(found[url] == pytest.approx(expected[url], rel=1e-3) for url in found)


def test_page_scores_of_rings_and_dead_ends(spark):
    # Two pages that only link to each other never settle by themselves; the third is a dead end.
    pages = [(f"b/{i}", i, 1, dt.datetime(2026, 1, 1), 200, "".join(f'<a href="/{n}">x</a>' for n in to)) for i, to in enumerate([[1], [0, 0, 1], [], [2, 0], [9]])]
    frame = spark.createDataFrame(pages, "url string, fetch_id long, site_id long, fetched_at timestamp, status int, html string")
    sites = spark.createDataFrame([(1, "b")], "site_id long, base_url string")
    expected = exact_scores([p[0] for p in pages], [("b/0", "b/1"), ("b/1", "b/0"), ("b/3", "b/2"), ("b/3", "b/0")])
    assert {r.url: r.score for r in page_rank(frame, sites).collect()} == pytest.approx(expected, rel=1e-3)
    assert page_rank(frame.limit(0), sites).count() == 0


@pytest.mark.parametrize("folder_name, parts", [("sf0.01", 1), ("sf0.01", 4), ("odd", 3)])
def test_sessions_equal_a_walk_through_sorted_fetches(spark, data_root, tmp_path, folder_name, parts):
    folder, source = os.path.join(data_root, folder_name), str(tmp_path / "in")
    log, sites = pq.read_table(os.path.join(folder, "site_pages.parquet")), collections.defaultdict(list)
    os.makedirs(source)
    for part in range(parts):
        pq.write_table(log.slice(part * (log.num_rows // parts + 1), log.num_rows // parts + 1), f"{source}/part-{part}.parquet")
        stream = spark.readStream.schema(CrawlTables(spark, folder).site_pages.schema).option("maxFilesPerTrigger", 1).parquet(source)
        found = jobs.stream_crawl_sessions(stream, str(tmp_path / "work")) if part in (0, parts - 1) else None
    for r in {r["fetch_id"]: r for r in log.to_pylist()}.values():
        sites[r["site_id"]].append((r["fetched_at"].replace(tzinfo=None), r["url"], r["status"] != 200))
    expected = []
    for site, fetches in sites.items():
        session = []
        for fetch in [*sorted(fetches), (dt.datetime.max, "", False)]:
            if session and fetch[0] - session[-1][0] > dt.timedelta(hours=1):
                expected.append((site, session[0][0], session[-1][0], len(session), len({u for _, u, _ in session}), sum(f for *_, f in session)))
                session = []
            session.append(fetch)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@FOLDERS
def test_change_rates_are_the_most_likely_ones(spark, data_root, folder_name):
    folder, fetches = os.path.join(data_root, folder_name), {}
    for r in rows(folder, "site_pages") + rows(folder, "archived_pages"):
        fetches[r["fetch_id"]] = r
    latest, urls = max(r["fetched_at"] for r in fetches.values()), collections.defaultdict(list)
    for r in fetches.values():
        urls[r["url"]] += [(r["fetched_at"], r["fetch_id"], r["html"])] if r["status"] == 200 and r["html"] is not None else []
    expected = {}
    for url, own in urls.items():
        own.sort(key=lambda f: f[:2])
        gaps = [((b[0] - a[0]) / dt.timedelta(days=1), a[2] != b[2]) for a, b in zip(own, own[1:]) if b[0] > a[0]]
        low, high = 1e-9, 1e4  # the likelihood has one peak: narrow it down by thirds
        while high / low > 1 + 1e-9:
            one, two = low ** (2 / 3) * high ** (1 / 3), low ** (1 / 3) * high ** (2 / 3)
            likely = [sum(math.log(max(-math.expm1(-r * t), 1e-300)) if changed else -r * t for t, changed in [*gaps, (30, True), (30, False)]) for r in (one, two)]
            low, high = (one, high) if likely[0] < likely[1] else (low, two)
        expected[url] = (sum(c for _, c in gaps), low, -math.expm1(-low * ((latest - own[-1][0]) / dt.timedelta(days=1))) if own else 1.0)
    tables = CrawlTables(spark, folder)
    found = {r.url: r for r in recrawl_schedule(tables.site_pages.unionByName(tables.archived_pages)).collect()}
    assert found.keys() == expected.keys()
    for url, (changed, rate, chance) in expected.items():
        assert found[url].changed_gaps == changed
        assert (found[url].changes_per_day, found[url].change_chance) == pytest.approx((rate, chance), rel=1e-5)
    order = sorted(found.values(), key=lambda r: (-r.change_chance, r.url.encode()))
    assert [r.selected for r in order] == [i < math.ceil(len(order) / 10) for i in range(len(order))]


def blocks_of(page):
    """Texts between tags, read by cutting the page at its markup."""
    found, inside = [], None
    for piece in re.split(r"(<!--.*?-->|<[/!a-zA-Z][^>]*>)", page, flags=re.S):
        tag = re.match(r"<(/?)(\w+)", piece)
        if tag and not piece.startswith("<!--"):
            name = tag[2].lower()
            if inside is None and not tag[1] and name in ("head", "script", "style"):
                inside = name
            elif inside == name and tag[1]:
                inside = None
        elif not piece.startswith("<!") and inside is None:
            text = " ".join(html.unescape(piece).split())
            found += [text] if text else []
    return found


@FOLDERS
def test_main_texts_equal_plain_counting(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    pages = {url: (r["site_id"], blocks_of(r["html"])) for url, r in current_usable(folder).items()}
    held, sites = collections.Counter(), collections.Counter(site for site, _ in pages.values())
    for site, blocks in pages.values():
        held.update({(site, b) for b in blocks})
    repeated = {k for k, n in held.items() if n > 1 and 2 * n > sites[k[0]]}
    expected = {url: (site, "\n".join(b for b in own if (site, b) not in repeated), len(own), sum((site, b) in repeated for b in own)) for url, (site, own) in pages.items()}
    assert {r.url: tuple(r)[1:] for r in q.page_boilerplate_job(spark, folder).collect()} == expected and repeated


def test_blocks_of_a_single_page_are_its_own(spark):
    frame = spark.createDataFrame([("a", 1, ["x", "x"]), ("b", 2, ["menu", "one"]), ("c", 2, ["menu", "menu"]), ("d", None, []), ("e", 2, ["Menu"])],
                                  "url string, site_id long, blocks array<string>")
    boilerplate = boilerplate_blocks(frame)
    assert [tuple(r) for r in boilerplate.collect()] == [(2, "menu", 2)]
    assert {tuple(r) for r in main_texts(frame, boilerplate).collect()} == {("a", 1, "x\nx", 2, 0), ("b", 2, "one", 2, 1), ("c", 2, "", 2, 2), ("d", None, "", 0, 0), ("e", 2, "Menu", 1, 0)}
