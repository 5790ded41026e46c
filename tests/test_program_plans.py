"""Course requirements and past catalog runs against plain Python models."""

import collections
import datetime as dt
import os
import re

import pytest

from pagetables.operators.prerequisites import program_prerequisites
from pagetables.plans import queries as q
from pagetables.plans.backfill import run_backfill, weekly_runs
from pagetables.plans.catalog_load import TABLE_ORDER, CatalogTables
from test_catalog_bruteforce import model


def walk(curricula, courses):
    """(program, course, required): (steps, in order), by a breadth-first walk from every course."""
    def words(text):
        return tuple(w.lower() for w in re.findall(r"[^\W_]+", text or ""))

    programs = collections.defaultdict(lambda: collections.defaultdict(lambda: (set(), set())))
    for program, url, name, semester in curricula:
        programs[program][url][0].add(words(name))
        programs[program][url][1].add(semester)
    texts, found = collections.defaultdict(set), {}
    for url, text in courses:
        texts[url].add(words(text))
    for program, own in programs.items():
        direct = {a: {b for b in own if b != a and any(n and text[i:i + len(n)] == n for n in own[b][0] for text in texts[a] for i in range(len(text)))} for a in own}
        for course in own:
            last, steps, seen = {course}, 0, set()
            while last:
                steps, last = steps + 1, set().union(*(direct[c] for c in last)) - seen
                seen |= last
                found |= {(program, course, c): (steps, min(own[c][1]) < min(own[course][1])) for c in last}
    return found


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_requirements_equal_a_graph_walk(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    _, curricula, courses, _ = model(folder)
    expected = walk([(r[2], r[5], r[4], r[6]) for r in curricula], [(r[3], r[5]) for r in courses])
    assert {tuple(r)[:3]: tuple(r)[3:] for r in q.program_prerequisites_job(spark, folder).collect()} == expected and expected


def test_requirements_follow_chains_and_cycles_within_a_program(spark):
    names = {"a": ["Алгебра 1"], "b": ["Data-Bases", "data bases II"], "c": ["Networks"], "d": ["!"], "e": ["Net"]}
    texts = [("a", "passed NETWORKS, or none"), ("b", "алгебра  1."), ("c", "Data bases (II)"), ("d", "Algebra 1"), ("e", None), ("e", "data"), ("x", "Networks")]
    curricula = [(p, c, n, s) for p, own in (("p", "abcde"), ("r", "abde")) for s, c in enumerate(own) for n in names[c]]
    found = program_prerequisites(spark.createDataFrame(curricula, "study_program_url string, course_url string, course_name_mk string, course_semester int"),
                                  spark.createDataFrame(texts, "course_url string, course_prerequisites string"))
    expected = walk(curricula, texts)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected
    assert expected["p", "a", "a"] == (3, False) and ("r", "a", "c") not in expected and expected["r", "b", "a"] == (1, True)


@pytest.mark.parametrize("folder_name", ["sf0.01"])
def test_backfill_appends_each_past_run(spark, data_root, tmp_path, folder_name):
    folder = os.path.join(data_root, folder_name)
    run = q.catalog_run(spark, folder)
    moments = weekly_runs(run.pages)
    assert all(m.weekday() == 0 and m.time() == dt.time() for m in moments) and len(moments) > 2
    chosen = [moments[0], moments[-2], moments[-1]]
    tables = CatalogTables(spark, f"past_{tmp_path.name.replace('-', '_')}", str(tmp_path / "tables"))
    report = [tuple(r) for r in run_backfill(run, tables, chosen).collect()]
    totals = collections.Counter()
    for moment in chosen:
        built = dict(zip(TABLE_ORDER, model(folder, moment)))
        for name in TABLE_ORDER:
            totals[name] += len(built[name])
            assert (moment.replace(tzinfo=None), name, len(built[name]), totals[name]) in report
    assert len(report) == 9 and all(spark.table(tables.table(name)).count() == totals[name] for name in TABLE_ORDER)
    assert [tuple(r) for r in run_backfill(run, tables, chosen).collect()] == report  # a second start adds nothing
    assert weekly_runs(run.pages.limit(0)) == []
