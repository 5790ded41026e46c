"""Streamed headers and courses against a plain Python model, however the input is cut into batches."""

import os

import pyarrow.parquet as pq
import pytest

from pagetables.functions.html import parse_html
from pagetables.plans.catalog_load import CatalogTables
from pagetables.sources.tables import CrawlTables
from pagetables.streaming import jobs
from test_catalog_bruteforce import S, repair, rows, text, to_int


def model(folder):
    """All headers that any usable fetches form, and their course rows."""
    base = {r["site_id"]: r["base_url"] for r in rows(folder, "sites")}
    seeds = {r["seed_url"] for r in rows(folder, "crawl_seeds") if r["enabled"]}
    fetches = [(r, parse_html(r["html"])) for r in rows(folder, "site_pages") if r["status"] == 200 and r["html"] is not None]
    programs, headers, newest = set(), set(), {}
    for r, page in fetches:
        if r["url"] in seeds:
            for entry in S["entry"].select(page):
                link = S["entry_link"].select_one(entry)
                named = text(S["entry_name"].select_one(entry)) is not None and to_int(text(S["entry_duration"].select_one(entry))) is not None
                if link is not None and named and link.attrs["href"].endswith("mk"):
                    programs.add(base[r["site_id"]] + link.attrs["href"])
        table = S["course_table"].select_one(page)
        if table is not None and (r["url"] not in newest or (r["fetched_at"], r["fetch_id"]) > newest[r["url"]][0]):
            newest[r["url"]] = (r["fetched_at"], r["fetch_id"]), table
    for r, page in fetches:
        for kind in ("mandatory", "elective") if r["url"] in programs else ():
            for section in S[f"{kind}_section"].select(page):
                for row in S["section_row"].select(section):
                    code, link, own = (S[f"row_{c}"].select_one(row) for c in ("code", "link", "semester"))
                    semester = own if own is not None or kind == "elective" else S["section_heading"].select_one(section)
                    if code is not None and link is not None and to_int(text(semester)) is not None:
                        headers.add((*repair(text(code), text(link)), base[r["site_id"]] + link.attrs["href"]))
    courses = []
    for code, name, url in headers:
        if url in newest:
            f = [text(S[c].select_one(newest[url][1])) for c in ("course_name_en", "course_professors", "course_prerequisites", "course_competence", "course_content")]
            if None not in (f[0], f[3], f[4]):
                code, english = repair(code, f[0])
                courses.append((code, name, english, url, *f[1:]))
    return headers, courses


@pytest.mark.parametrize("folder_name, parts, stops", [("sf0.01", 1, 1), ("sf0.01", 4, 2), ("odd", 3, 1)])
def test_streamed_courses_equal_the_model(spark, data_root, tmp_path, folder_name, parts, stops):
    folder, source, work = os.path.join(data_root, folder_name), str(tmp_path / "in"), str(tmp_path / "work")
    crawl, log = CrawlTables(spark, folder), pq.read_table(os.path.join(folder, "site_pages.parquet"))
    os.makedirs(source)
    tables = CatalogTables(spark, f"streamed_{tmp_path.name.replace('-', '_')}", str(tmp_path / "tables"))
    step = -(-log.num_rows // parts)
    for part in range(parts):
        pq.write_table(log.slice(part * step, step), f"{source}/part-{part}.parquet")
        if part == parts - 1 or part < stops - 1:  # later runs go on where the one before stopped
            stream = spark.readStream.schema(crawl.site_pages.schema).option("maxFilesPerTrigger", 1).parquet(source)
            found = jobs.stream_courses(stream, crawl.crawl_seeds, crawl.sites, work, tables)
    headers, courses = model(folder)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, courses)) and courses
    assert spark.table(tables.table("courses")).count() == len(courses)
    assert sorted(map(repr, map(tuple, spark.read.parquet(f"{work}/course_headers").collect()))) == sorted(map(repr, headers))
