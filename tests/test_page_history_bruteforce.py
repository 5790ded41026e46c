"""Reports over many fetches of a page, against plain Python loops over the same tables.

Only the page tree and selector matching are shared with the library.
"""

import collections
import os

import pytest

from pagetables.functions.html import Selector, parse_html
from pagetables.plans import queries as q
from tests.test_catalog_bruteforce import S, model, repair, rows, text, to_int

FOLDERS = pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def usable(fetch):
    return fetch["status"] == 200 and fetch["html"] is not None


def by_time(fetch):
    return fetch["fetched_at"], fetch["fetch_id"]


def course_rows(fetch, base):
    doc, out = parse_html(fetch["html"]), set()
    for kind, sel in (("MANDATORY", S["mandatory_section"]), ("ELECTIVE", S["elective_section"])):
        for section in sel.select(doc):
            for tr in S["section_row"].select(section):
                code, link, own = (S[k].select_one(tr) for k in ("row_code", "row_link", "row_semester"))
                if code is None or link is None or "href" not in link.attrs:
                    continue
                heading = S["section_heading"].select_one(section) if kind == "MANDATORY" else None
                semester = to_int(text(own if own is not None else heading))
                if semester is not None:
                    out.add((*repair(text(code), text(link)), base[fetch["site_id"]] + link.attrs["href"], semester, kind))
    return out


@FOLDERS
def test_program_page_changes(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    base = {r["site_id"]: r["base_url"] for r in rows(folder, "sites")}
    programs = {p[2] for p in model(folder)[0]}
    fetches = collections.defaultdict(dict)
    for r in rows(folder, "site_pages") + rows(folder, "archived_pages"):
        if usable(r) and r["url"] in programs:
            fetches[r["url"]][r["fetch_id"]] = r
    expected = set()
    for url, found in fetches.items():
        found = sorted(found.values(), key=by_time)
        for old, new in zip(found, found[1:]):
            a, b = course_rows(old, base), course_rows(new, base)
            expected |= {(url, new["fetch_id"], "added", *c) for c in b - a} | {(url, new["fetch_id"], "removed", *c) for c in a - b}
    got = bag(q.program_page_changes_job(spark, folder).drop("fetched_at"))
    assert expected and got == collections.Counter(expected)


@FOLDERS
def test_site_page_kinds(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    log = {r["fetch_id"]: r for r in rows(folder, "site_pages")}.values()
    urls = collections.defaultdict(list)
    for r in log:
        urls[r["url"]].append(r)
    article, expected = Selector("article"), collections.defaultdict(lambda: [0, 0])
    for url, found in urls.items():
        good = [r for r in found if usable(r)]
        kind = "unknown"
        if good:
            doc = parse_html(max(good, key=by_time)["html"])
            if S["course_table"].select_one(doc):
                kind = "course"
            elif S["mandatory_section"].select_one(doc) or S["elective_section"].select_one(doc):
                kind = "english_program" if url.endswith("en") else "program"
            else:
                kind = "index" if S["entry"].select_one(doc) else "news" if article.select_one(doc) else "other"
        for r in found:
            expected[r["site_id"], kind][0] += 1
        current = max(found, key=by_time)
        expected[current["site_id"], kind][1] += usable(current)
    assert bag(q.site_page_kinds_job(spark, folder)) == collections.Counter((*k, *v) for k, v in expected.items())


@FOLDERS
def test_study_guide(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    _, curricula, courses, _ = model(folder)
    details = {c[3]: (c[2], *c[4:], True) for c in courses}
    expected = {(*row, *details.get(row[5], (None,) * 5 + (False,))) for row in curricula}
    assert bag(q.study_guide_job(spark, folder)) == collections.Counter(expected)


def test_extract_records_takes_the_callers_selectors(spark, tmp_path):
    # Pages made up for this test.
    pages = [(1, "<ul><li><a href=' /x&amp;y '> One </a><li><a>Two</a></ul><!-- <a>no</a> --><p>end"), (2, ""), (3, None)]
    spark.createDataFrame(pages, "page_id long, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = bag(q.extract_records_job(spark, str(tmp_path), {"link": "li > a", "last": "p"}))
    assert got == collections.Counter([(1, "link", 1, "One", " /x&y "), (1, "link", 2, "Two", None), (1, "last", 1, "end", None)])
