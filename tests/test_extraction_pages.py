"""Generic extraction operators on the shared raw-pages table, against regex oracles.

The oracles only look at parts of the markup that every parser reads the same way:
the first title, footer presence and the nav menu links.
"""

import html as htmllib
import os
import re

import pyarrow.parquet as pq
import pytest

from pagetables.operators.extraction import (extract_first_record, extract_links, extract_records,
                                             extract_sections, extract_text)


@pytest.fixture(scope="module")
def pages(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "pages.parquet")).select("page_id", "url", "html")


@pytest.fixture(scope="module")
def raw(sf001):
    return pq.read_table(os.path.join(sf001, "pages.parquet"), columns=["page_id", "html"]).to_pylist()


def without_comments(h):
    return re.sub(r"<!--.*?-->", "", h, flags=re.S)


def test_title_text(pages, raw):
    got = {r.page_id: r.text for r in extract_text(pages, "html", "title").collect()}
    for r in raw:
        m = re.search(r"<title[^>]*>(.*?)</title>", without_comments(r["html"]), re.S | re.I)
        expected = None if m is None else htmllib.unescape(re.sub(r"<[^>]+>", "", m.group(1))).strip()
        assert got[r["page_id"]] == expected


def test_nav_links(pages, raw):
    got = {}
    for r in extract_links(pages, "html", "nav > ul > li > a", "href").collect():
        got.setdefault(r.page_id, []).append(r.link)
    for r in raw:
        h = without_comments(r["html"])
        navs = re.findall(r"<nav[^>]*>(.*?)</nav>", h, re.S | re.I)
        expected = [htmllib.unescape(href) for nav in navs for href in
                    re.findall(r"<li[^>]*>\s*<a[^>]*\bhref=\"([^\"]*)\"", nav, re.I)]
        assert got.get(r["page_id"], []) == expected


def test_records_sections_and_first_record_on_small_made_up_pages(spark):
    page = ("<div class='s k1'><h3><span> One </span></h3><table><tr><td>a</td><td><a href='/x'>X</a></td></tr>"
            "<tr><td>b</td></tr></table></div><div class='s k2'><table><tr><td>c</td></tr></table></div>"
            "<footer><p>f1</p><p>f2</p></footer>")
    df = spark.createDataFrame([(1, page), (2, None)], "id int, html string")
    recs = extract_records(df, "html", "tr", {"first": "td:nth-child(1)", "href": ("a", "href")}, outer=True)
    assert sorted((r.id, r.pos, r.first, r.href) for r in recs.collect()) == [
        (1, 1, "a", "/x"), (1, 2, "b", None), (1, 3, "c", None), (2, None, None, None)]
    secs = extract_sections(df, "html", {"one": ".s.k1", "two": ".s.k2"}, "h3 > span", "tr",
                            {"cell": "td:nth-child(1)"})
    assert sorted((r.kind, r.heading, r.row_pos, r.cell) for r in secs.collect()) == [
        ("one", "One", 1, "a"), ("one", "One", 2, "b"), ("two", None, 1, "c")]
    first = extract_first_record(df, "html", "footer", {"second": "p:nth-child(2)"})
    assert sorted(((r.id, r.found, r.second) for r in first.collect()), key=str) == [(1, True, "f2"), (2, None, None)]


def test_plain_snapshot_becomes_a_fetch_log(spark, pages):
    from pagetables.functions.extract import FirstText, page_extractor
    from pagetables.operators.pages import parsed_current_pages
    from pagetables.sources.tables import as_fetch_log
    log = as_fetch_log(pages, site_id=1)
    assert {"status", "fetch_id", "fetched_at", "site_id"} <= set(log.columns)
    parsed = parsed_current_pages(log, page_extractor(title=FirstText("title")))
    assert parsed.count() == pages.count()
