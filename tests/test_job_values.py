"""Values of the catalog jobs against plain Python over the brute-force model of the catalog."""

import os
import re
from collections import Counter, defaultdict

import pytest

from pagetables.functions.html import parse_html
from pagetables.plans import queries as q
from test_catalog_bruteforce import CODE, S, model, repair, rows, text, to_int

JOBS = ["seed_pages", "seed_status", "index_entries", "attach_pages", "refetch_frontier", "page_titles", "program_sections", "mandatory_courses",
        "elective_courses", "course_headers", "distinct_headers", "course_details", "course_page_extras", "page_code_mismatch", "course_detail_changes",
        "code_repairs", "domain_checks", "course_type_from_flag", "programs_per_site", "program_course_counts", "semester_load", "course_reuse",
        "top_shared_courses", "code_collisions", "code_mismatch", "orphan_course_pages", "broken_course_links", "duplicate_programs",
        "semester_conflicts", "site_catalog_summary", "professor_load", "approx_distinct_headers", "unreached_pages"]


def grouped(items, key, value=lambda r: r):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(value(item))
    return groups


def course_fields(page):
    """What a course page says, as the details and the extras jobs return it; None without the course table."""
    table = S["course_table"].select_one(page)
    if table is None:
        return None
    english, *others = (text(S[c].select_one(table)) for c in ("course_name_en", "course_professors", "course_prerequisites", "course_competence", "course_content"))
    code, english = repair(None, english)
    name, own_code, year, season = (text(S[c].select_one(table)) for c in ("page_name_mk", "page_code", "academic_year", "season"))
    link = S["canonical_link"].select_one(page)
    return (code, english, *others), (name, own_code, link.attrs.get("href") if link else None, year, "WINTER" if season == "Зимски" else "SUMMER")


def expected_values(folder):
    """The rows that each job must return, from the tables read row by row."""
    programs, curricula, courses, _ = model(folder)
    sites = {r["site_id"]: r["base_url"] for r in rows(folder, "sites")}
    log = list({r["fetch_id"]: r for r in rows(folder, "site_pages")}.values())
    current = {url: max(own, key=lambda r: (r["fetched_at"], r["fetch_id"])) for url, own in grouped(log, lambda r: r["url"]).items()}
    usable = {url: r for url, r in current.items() if r["status"] == 200 and r["html"] is not None}
    trees = {url: parse_html(r["html"]) for url, r in usable.items()}
    seeds = {r["seed_url"] for r in rows(folder, "crawl_seeds") if r["enabled"]}
    want = {}

    want["seed_pages"] = [(s, *((current[s]["fetch_id"], current[s]["fetched_at"].replace(tzinfo=None), current[s]["status"]) if s in current else (None,) * 3), s in usable) for s in seeds]
    entries, listed = [], []
    for seed in seeds & usable.keys():
        for place, entry in enumerate(S["entry"].select(trees[seed]), 1):
            link = S["entry_link"].select_one(entry)
            name, years = (text(S[f"entry_{c}"].select_one(entry)) for c in ("name", "duration"))
            href = link.attrs["href"] if link else None
            entries.append((seed, place, name, years, href))
            if href is not None and (sites[usable[seed]["site_id"]] + href).endswith("mk"):
                listed.append((seed, usable[seed]["site_id"], sites[usable[seed]["site_id"]] + href, to_int(years) if name is not None else None))
    kept = [r for r in listed if r[3] is not None]
    want["index_entries"] = entries
    count = [Counter(r[0] for r in x) for x in (entries, listed, kept)]
    want["seed_status"] = [(s, current[s]["status"] if s in current else None, s in usable, *[c[s] for c in count], count[1][s] - count[2][s]) for s in seeds]
    assert Counter(r[2] for r in kept) == Counter(p[2] for p in programs)

    want["attach_pages"] = [(p[2], *((current[p[2]]["fetch_id"], current[p[2]]["status"]) if p[2] in current else (None, None))) for p in programs]
    frontier = seeds | {p[2] for p in programs} | {c[5] for c in curricula}
    want["refetch_frontier"] = [(u, "missing", None) if u not in current else (u, "transport", None) if current[u]["status"] is None else (u, "server", current[u]["status"])
                                for u in frontier if u not in current or current[u]["status"] is None or 500 <= current[u]["status"] <= 599]
    first = {tag: re.compile(rf"<{tag}\b[^>]*>(.*?)</{tag}>", re.S | re.I) for tag in ("title", "h1")}
    want["page_titles"] = [(u, r["site_id"], *[None if (m := first[tag].search(re.sub("<!--.*?-->", "", r["html"], flags=re.S))) is None else text(parse_html(m[1])) for tag in first]) for u, r in usable.items()]

    sections, repairs, flags = [], [], []
    for url in {p[2] for p in programs} & usable.keys():
        for kind in ("MANDATORY", "ELECTIVE"):
            for at, section in enumerate(S[f"{kind.lower()}_section"].select(trees[url]), 1):
                heading = text(S["section_heading"].select_one(section))
                for place, row in enumerate(S["section_row"].select(section), 1):
                    code, link = S["row_code"].select_one(row), S["row_link"].select_one(row)
                    sections.append((url, kind, at, place, heading, row.td_children(), code is not None and link is not None))
                    if code is not None and link is not None:
                        target = sites[usable[url]["site_id"]] + link.attrs["href"]
                        flags.append((url, target, kind == "ELECTIVE", kind))
                        if CODE.match(text(link)):
                            repairs.append((url, target, text(code), text(link), *repair(text(code), text(link))))
    want |= {"program_sections": sections, "code_repairs": repairs, "course_type_from_flag": flags}

    for kind in ("MANDATORY", "ELECTIVE"):
        listings = Counter(p[2] for p in programs)
        own = Counter((r[2], *r[3:7]) for r in curricula if r[7] == kind)
        want[f"{kind.lower()}_courses"] = [r for r, n in own.items() for _ in range(n // listings[r[0]])]
    want["course_headers"] = [(r[2], *r[3:6]) for r in curricula]
    want["distinct_headers"] = [(*h, len(set(p))) for h, p in grouped(curricula, lambda r: r[3:6], lambda r: r[2]).items()]
    want["domain_checks"] = [(r[2], r[5], r[3], *(f := (bool(CODE.match(r[3])), 2 <= r[1] <= 4, 1 <= r[6] <= 8, True)), all(f)) for r in curricula]

    read = {url: f for url, tree in trees.items() if (f := course_fields(tree))}
    want["course_details"] = [(url, *f[0]) for url, f in read.items()]
    want["course_page_extras"] = [(url, *f[1]) for url, f in read.items()]
    want["page_code_mismatch"] = {(r[5], r[3], read[r[5]][1][1]) for r in curricula if r[5] in read and read[r[5]][1][1] != r[3]}
    good = grouped([(r["url"], f[0][1:]) for r in log if r["status"] == 200 and r["html"] is not None and (f := course_fields(parse_html(r["html"])))], lambda r: r[0], lambda r: r[1])
    want["course_detail_changes"] = [(url, len(own), *(n := [len(set(v)) for v in zip(*own)]), max(n) > 1) for url, own in good.items() if len(own) > 1]

    def distinct(own, *places):
        return len({tuple(r[i] for i in places) for r in own})

    def kind(own, name):
        return [r for r in own if r[7] == name]

    pages, places, reuse = grouped(curricula, lambda r: r[2]), grouped(curricula, lambda r: (r[2], r[6])), grouped(curricula, lambda r: r[5])
    both = ("MANDATORY", "ELECTIVE")
    want["program_course_counts"] = [(p, m := distinct(kind(own, both[0]), 5), e := distinct(kind(own, both[1]), 5), distinct(kind(own, both[0]), 6), e / (m + e)) for p, own in pages.items()]
    want["semester_load"] = [(*k, *[distinct(kind(own, t), 5) for t in both]) for k, own in places.items()]
    want["course_reuse"] = [(u, distinct(own, 2), *[distinct(kind(own, t), 2) for t in both], distinct(own, 3), distinct(own, 4)) for u, own in reuse.items()]
    want["semester_conflicts"] = [(*k, distinct(own, 6, 7), distinct(own, 7), min(r[6] for r in own), max(r[6] for r in own))
                                  for k, own in grouped(curricula, lambda r: (r[2], r[5])).items() if distinct(own, 6, 7) > 1]
    want["duplicate_programs"] = [(u, len(own), distinct(own, 0), distinct(own, 1)) for u, own in grouped(programs, lambda r: r[2]).items() if len(own) > 1]
    want["code_collisions"] = [(c, len(own), distinct(own, 3), distinct(own, 1)) for c, own in grouped(courses, lambda r: r[0]).items() if distinct(own, 1, 3) > 1]
    want["code_mismatch"] = {(r[5], r[4], r[3], c[0]) for r in curricula for c in courses if (c[3], c[1]) == (r[5], r[4]) and c[0] != r[3]}
    want["orphan_course_pages"] = [(u, r["site_id"], r["fetched_at"].replace(tzinfo=None)) for u, r in usable.items() if "/subject/" in u and u not in reuse]
    want["broken_course_links"] = [(u, current[u]["status"] if u in current else None, u in current, distinct(own, 2)) for u, own in reuse.items() if u not in usable]
    named = grouped([(p, c) for c in courses for p in {x.strip() for x in (c[4] or "").split(",")} - {""}], lambda r: r[0], lambda r: r[1])
    want["professor_load"] = [(p, distinct(own, 3), len(own)) for p, own in named.items()]

    offers, on_site = grouped(kept, lambda r: r[1]), defaultdict(list)
    for site, own in offers.items():
        for url in {r[2] for r in own}:
            on_site[site] += pages.get(url, [])
        lowest = [min(y) for y in grouped(own, lambda r: r[2], lambda r: r[3]).values()]
        want.setdefault("programs_per_site", []).append((site, len(own), len(lowest), min(r[3] for r in own), max(r[3] for r in own), sum(lowest) / len(lowest)))
        shared = sorted((-distinct(x, 2), u) for u, x in grouped(on_site[site], lambda r: r[5]).items())[:10]
        want.setdefault("top_shared_courses", []).extend((site, i, u, -n) for i, (n, u) in enumerate(shared, 1))
    own_seeds = grouped({(r["site_id"], r["seed_url"]) for r in rows(folder, "crawl_seeds") if r["enabled"]}, lambda r: r[0], lambda r: r[1])
    want["site_catalog_summary"] = [(s, len(own_seeds[s]), len(set(own_seeds[s]) & usable.keys()), distinct(offers[s], 2), len(on_site[s]), distinct(on_site[s], 5)) for s in sites]
    want["approx_distinct_headers"] = [(s, len(own), float(distinct(own, 3, 4, 5))) for s, own in on_site.items() if own]  # exact for so few

    links = {u: {sites[r["site_id"]] + a for a in re.findall(r'<a\b[^>]*?\bhref="([^"]*)"', re.sub("<!--.*?-->|<script.*?</script>", "", r["html"], flags=re.S))} for u, r in usable.items()}
    reached, last = set(), seeds & current.keys()
    while last:
        reached, last = reached | last, {t for u in last for t in links.get(u, ()) if t in current} - reached - last
    want["unreached_pages"] = [(u, r["site_id"], "course" if "/subject/" in u else "program" if "/program/" in u else "other") for u, r in usable.items() if u not in reached]
    return want


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def crawl(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, q.catalog_run(spark, folder), expected_values(folder)


def shown(row):
    return repr(tuple(round(v, 9) if isinstance(v, float) else v for v in row))


@pytest.mark.parametrize("name", JOBS)
def test_job_values(spark, monkeypatch, crawl, name):
    folder, run, expected = crawl
    monkeypatch.setattr(q, "catalog_run", lambda *_: run)  # all jobs read one parse
    found = Counter(map(shown, getattr(q, f"{name}_job")(spark, folder).collect()))
    assert found == Counter(map(shown, expected[name]))
