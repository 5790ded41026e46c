"""program_overlap (prefix-filtered set-similarity join) against all pairs in Python."""

import itertools
import os

import pytest

from pagetables.operators.catalog import CatalogRun
from pagetables.operators.reports import program_overlap
from pagetables.sources.tables import CrawlTables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("threshold", [0.5, 0.2])
def test_overlap_matches_all_pairs(spark, data_root, folder, threshold):
    t = CrawlTables(spark, os.path.join(data_root, folder))
    run = CatalogRun(t.site_pages, t.crawl_seeds, t.sites)
    sets, sites = {}, {}
    for r in run.curricula_full().select("study_program_url", "course_url").collect():
        sets.setdefault(r.study_program_url, set()).add(r.course_url)
    for r in run.study_programs_full().select("site_id", "study_program_url").collect():
        sites.setdefault(r.study_program_url, set()).add(r.site_id)
    expected = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = sites.get(a, set()) & sites.get(b, set())
        shared = len(sets[a] & sets[b])
        jac = shared / len(sets[a] | sets[b])
        if common and jac >= threshold:
            expected[(a, b)] = (min(common), shared, round(jac, 12))
    got = {(r.program_a, r.program_b): (r.site_id, r.shared, round(r.jaccard, 12))
           for r in program_overlap(run, threshold).collect()}
    assert got == expected
