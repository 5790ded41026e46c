"""The catalog jobs against a brute-force Python model of the same rules.

The model reads the tables row by row, keeps the current page of each URL in a dict,
and applies the selection, repair, join and dedup rules with plain Python; only the
page tree and selector matching are shared with the library.
"""

import collections
import os
import re

import pyarrow.parquet as pq
import pytest

from pagetables.functions.html import Selector, parse_html
from pagetables.operators.catalog import DEFAULT_LAYOUT as L
from pagetables.operators.catalog import CatalogRun
from pagetables.sources.tables import CrawlTables

CODE = re.compile(r"F23L[1-3][SW]\d{3}")
S = {k: Selector(v) for k, v in vars(L).items() if isinstance(v, str) and k != "language_suffix"}


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def text(el):
    return None if el is None else el.text().strip()


def to_int(s):
    if s is not None and re.fullmatch(r"[0-9]+", s) and int(s) < 2 ** 31:
        return int(s)
    return None


def repair(code, name):
    if name is not None and CODE.match(name):
        parts = name.split(" ")
        return parts[0].upper(), " ".join(parts[1:])
    return code, name


def model(folder, before=None):
    """The catalog's tables and rejects, as if the log held only the fetches ``before`` a time."""
    current = {}
    for r in rows(folder, "site_pages"):
        if before is not None and r["fetched_at"] >= before:
            continue
        best = current.get(r["url"])
        if best is None or (r["fetched_at"], r["fetch_id"]) > (best["fetched_at"], best["fetch_id"]):
            current[r["url"]] = r
    base = {r["site_id"]: r["base_url"] for r in rows(folder, "sites")}
    seeds = {r["seed_url"] for r in rows(folder, "crawl_seeds") if r["enabled"]}

    def page(url):
        p = current.get(url)
        return p if p and p["status"] == 200 and p["html"] is not None else None

    programs, curricula, courses, rejects = [], [], [], []
    for seed in sorted(seeds):
        p = page(seed)
        if p is None:
            rejects.append(("study_programs", seed))
            continue
        for entry in S["entry"].select(parse_html(p["html"])):
            a = S["entry_link"].select_one(entry)
            if a is None:
                continue
            url = base[p["site_id"]] + a.attrs["href"]
            if not url.endswith("mk"):
                continue
            name, dur = text(S["entry_name"].select_one(entry)), to_int(text(S["entry_duration"].select_one(entry)))
            if name is None or dur is None:
                rejects.append(("study_programs", url))
                continue
            programs.append((name, dur, url))
    parsed = {}
    for prog in programs:
        url = prog[2]
        p = page(url)
        if p is None:
            rejects.append(("curricula", url))
            continue
        if url not in parsed:
            doc, out = parse_html(p["html"]), []
            for kind, sel in (("MANDATORY", S["mandatory_section"]), ("ELECTIVE", S["elective_section"])):
                for section in sel.select(doc):
                    heading = text(S["section_heading"].select_one(section))
                    for tr in S["section_row"].select(section):
                        code_el, link = S["row_code"].select_one(tr), S["row_link"].select_one(tr)
                        if code_el is None or link is None:
                            continue
                        sem_el = S["row_semester"].select_one(tr)
                        sem = text(sem_el) if sem_el is not None else (heading if kind == "MANDATORY" else None)
                        code, name = repair(text(code_el), text(link))
                        out.append((code, name, base[p["site_id"]] + link.attrs["href"], to_int(sem), kind))
            parsed[url] = out
        for code, name, curl, sem, kind in parsed[url]:
            if sem is None:
                rejects.append(("curricula", url))
            else:
                curricula.append(prog + (code, name, curl, sem, kind))
    for code, name, curl in sorted({c[3:6] for c in curricula}):
        p = page(curl)
        table = S["course_table"].select_one(parse_html(p["html"])) if p else None
        if table is None:
            rejects.append(("courses", curl))
            continue
        f = {k: text(S[k].select_one(table)) for k in ("course_name_en", "course_professors",
                                                      "course_prerequisites", "course_competence", "course_content")}
        if None in (f["course_name_en"], f["course_competence"], f["course_content"]):
            rejects.append(("courses", curl))
            continue
        new_code, name_en = repair(code, f["course_name_en"])
        courses.append((new_code, name, name_en, curl, f["course_professors"], f["course_prerequisites"],
                        f["course_competence"], f["course_content"]))
    return programs, curricula, courses, rejects


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_catalog_matches_brute_force(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    programs, curricula, courses, rejects = model(folder)
    t = CrawlTables(spark, folder)
    run = CatalogRun(t.site_pages, t.crawl_seeds, t.sites)
    bag = collections.Counter
    assert bag(tuple(r) for r in run.study_programs().collect()) == bag(programs)
    assert bag(tuple(r) for r in run.curricula().collect()) == bag(curricula)
    assert bag(tuple(r) for r in run.courses().collect()) == bag(courses)
    assert bag((r.stage, r.url) for r in run.rejects().collect()) == bag(rejects)
    assert len(curricula) > 0 and len(courses) > 0
