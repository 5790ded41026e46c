"""The catalog pipeline on a small hand-made site (all pages are made up for the test)."""

import datetime as dt

import pytest

from pagetables.operators.catalog import CatalogRun

BASE = "https://uni.example"
T0 = dt.datetime(2026, 9, 1, 12, 0, 0)

INDEX = """<html><body><div><div><div><div><div><ul>
<li><div><a href="/program/a/mk"><span>\n Прва  </span> <span>4</span></a></div></li>
<li><div><a href="/program/a/en"><span>First</span> <span>4</span></a></div></li>
<li><div><a><span>Без линк</span> <span>3</span></a></div></li>
<li><div><a href="/program/b/xmk"><span>Втора</span> <span>٣</span></a></div></li>
<li><div><a href="/program/c/mk/"><span>Трета</span> <span>3</span></a></div></li>
<li><div><a href="/program/d/mk"><span>Четврта</span> <span>2</span></a></div></li>
<li><div><a href="/program/a/mk"><span>Прва</span> <span>4</span></a></div></li>
</ul></div></div></div></div></div></body></html>"""

PROGRAM_A = """<html><body><div class="row">
<div class="col-sm-12 col-md-6"><h3>Семестар <span> 3 </span></h3><table>
<tr><th>Код</th><th>Предмет</th></tr>
<tr><td>F23L1W001</td><td><a href="/subject/1">Алфа<br>Бета &amp; Гама</a></td></tr>
<tr><td>F23L1W002</td><td><a href="/subject/2">Делта</a></td><td>6</td></tr>
<tr><td>F23L1W003</td><td><a href="/subject/3">Ета</a></td><td> </td></tr>
<tr><td></td><td>Изборен предмет</td></tr>
<tr><td>F23L1W004</td><td><b><a href="/subject/4">Тета</a></b></td></tr>
<tr><td>  </td><td><a href="/subject/5">Јота</a></td></tr>
<tr><td>OLD7</td><td><a href="/subject/7">F23L2S007  Капа</a></td></tr>
</table></div>
<div class="col-md-12 col-sm-12"><table>
<tr><td>F23L3S010</td><td><a href="/subject/10">Ламбда</a></td><td> 5 </td></tr>
<tr><td>F23L3S011</td><td><a href="/subject/11">Ми</a></td><td>IV</td></tr>
<tr><td>F23L3S012</td><td><a href="/subject/12">Ни</a></td></tr>
<tr><td>F23L1W001</td><td><a href="/subject/1">Алфа</a></td><td>2</td></tr>
</table></div></div></body></html>"""

PROGRAM_D_OLD = """<html><body><div class="col-md-6 col-sm-12"><h3><span>1</span></h3><table>
<tr><td>F23L1S020</td><td><a href="/subject/20">Стар</a></td></tr></table></div></body></html>"""


def course_page(name_en, prereq_row=True, prereq="Ништо"):
    rows = [
        f'<tr><td>1</td><td></td><td><p><b>Име</b></p><p><span>{name_en}</span></p></td></tr>',
        '<tr><td>2</td><td></td><td><p><span>X</span></p></td></tr>',
        '<tr><td>3</td></tr><tr><td>4</td></tr><tr><td>5</td></tr>',
        '<tr><td>6</td><td><p></p><p><span>1</span><span>Зимски</span></p></td></tr>',
        '<tr><td>7</td><td></td><td>Проф. А, Проф. Б<br>Проф. В</td></tr>',
    ]
    if prereq_row:
        rows.append(f'<tr><td>8</td><td></td><td>{prereq}</td></tr>')
    else:
        rows.append('<tr><td>8</td></tr>')
    rows += ['<tr><td>9</td><td><p></p><p></p><p> Цели </p></td></tr>',
             '<tr><td>10</td><td><p></p><p></p><p>Содржина</p></td></tr>']
    return ('<html><head></head><body><table class="table-sm table table-striped table-bordered">'
            + "".join(rows) + "</table></body></html>")


def fixture_tables(spark):
    pages = []
    fid = [100]

    def fetch(url, html, status=200, minutes=0, copies=1):
        fid[0] += 1
        for _ in range(copies):
            pages.append((fid[0], BASE + url, 1, T0 + dt.timedelta(minutes=minutes), status, html))

    fetch("/index", INDEX, copies=2)
    fetch("/program/a/mk", PROGRAM_A)
    fetch("/program/b/xmk", PROGRAM_A)
    fetch("/program/d/mk", PROGRAM_D_OLD, minutes=-10)
    fetch("/program/d/mk", None, status=None, minutes=5)
    fetch("/subject/1", course_page("Alpha"))
    fetch("/subject/2", course_page("F23L3S999 Delta"))
    fetch("/subject/5", course_page("Iota", prereq=""))
    fetch("/subject/7", course_page("Kappa", prereq_row=False))
    fetch("/subject/10", course_page("Lambda"), status=500)
    fetch("/subject/12", "<html><body><p>moved</p></body></html>")
    site_pages = spark.createDataFrame(
        pages, "fetch_id bigint, url string, site_id bigint, fetched_at timestamp, status int, html string")
    seeds = spark.createDataFrame([(1, 1, BASE + "/index", True), (2, 1, BASE + "/index", True),
                                   (3, 1, BASE + "/gone", True), (4, 1, BASE + "/off", False)],
                                  "seed_id bigint, site_id bigint, seed_url string, enabled boolean")
    sites = spark.createDataFrame([(1, "uni.example", BASE)], "site_id bigint, host string, base_url string")
    return site_pages, seeds, sites


EXPECTED_PROGRAMS = sorted([
    ("Прва", 4, BASE + "/program/a/mk"),
    ("Четврта", 2, BASE + "/program/d/mk"),
    ("Прва", 4, BASE + "/program/a/mk"),
])

A = BASE + "/program/a/mk"
EXPECTED_CURRICULA_A = sorted([
    ("F23L1W001", "АлфаБета & Гама", BASE + "/subject/1", 3, "MANDATORY"),
    ("F23L1W002", "Делта", BASE + "/subject/2", 6, "MANDATORY"),
    ("", "Јота", BASE + "/subject/5", 3, "MANDATORY"),
    ("F23L2S007", " Капа", BASE + "/subject/7", 3, "MANDATORY"),
    ("F23L3S010", "Ламбда", BASE + "/subject/10", 5, "ELECTIVE"),
    ("F23L1W001", "Алфа", BASE + "/subject/1", 2, "ELECTIVE"),
])


@pytest.fixture(scope="module")
def run(spark):
    pages, seeds, sites = fixture_tables(spark)
    return CatalogRun(pages, seeds, sites)


def test_study_programs(run):
    assert sorted(tuple(r) for r in run.study_programs().collect()) == EXPECTED_PROGRAMS


def test_curricula_copies_program_columns_per_listing(run):
    rows = [tuple(r) for r in run.curricula().collect()]
    assert len(rows) == 2 * len(EXPECTED_CURRICULA_A)
    assert all(r[:3] == ("Прва", 4, A) for r in rows)
    assert sorted(r[3:] for r in rows) == sorted(EXPECTED_CURRICULA_A * 2)


def test_courses_dedup_headers_and_repair_english_name(run):
    got = sorted(tuple(r) for r in run.courses().collect())
    prof = "Проф. А, Проф. БПроф. В"
    assert got == sorted([
        ("F23L1W001", "АлфаБета & Гама", "Alpha", BASE + "/subject/1", prof, "Ништо", "Цели", "Содржина"),
        ("F23L1W001", "Алфа", "Alpha", BASE + "/subject/1", prof, "Ништо", "Цели", "Содржина"),
        ("F23L3S999", "Делта", "Delta", BASE + "/subject/2", prof, "Ништо", "Цели", "Содржина"),
        ("", "Јота", "Iota", BASE + "/subject/5", prof, "", "Цели", "Содржина"),
        ("F23L2S007", " Капа", "Kappa", BASE + "/subject/7", prof, None, "Цели", "Содржина"),
    ])


def test_rejects(run):
    got = sorted((r.stage, r.url) for r in run.rejects().collect())
    assert got == sorted([
        ("study_programs", BASE + "/gone"),
        ("study_programs", BASE + "/program/b/xmk"),
        ("curricula", BASE + "/program/d/mk"),
        ("curricula", A), ("curricula", A), ("curricula", A), ("curricula", A),
        ("curricula", A), ("curricula", A),
        ("courses", BASE + "/subject/10"),
    ])


def plan_nodes(df):
    """Names of the live physical operators (cached subtrees were computed when cached)."""
    names, stack = [], [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
            continue
        names.append(name)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return names


def test_parse_runs_once_per_page(run):
    assert plan_nodes(run.curricula()).count("ArrowEvalPython") <= 1
    assert plan_nodes(run.courses()).count("ArrowEvalPython") <= 1


def test_missing_index_and_sectionless_program_give_empty_tables(spark):
    pages, seeds, sites = fixture_tables(spark)
    no_pages = pages.limit(0)
    empty = CatalogRun(no_pages, seeds, sites)
    assert empty.study_programs().count() == 0 and empty.curricula().count() == 0
    assert empty.courses().count() == 0
    assert [f.name for f in empty.curricula().schema.fields][-2:] == ["course_semester", "course_type"]
    assert sorted(r.url for r in empty.rejects().collect()) == [BASE + "/gone", BASE + "/index"]
    bare = pages.where(~pages.url.contains("/program/a/") & ~pages.url.contains("/program/b/"))
    run = CatalogRun(bare, seeds, sites)
    assert run.curricula().count() == 0


def test_semester_gaps_arithmetic_matches_listing(spark):
    from types import SimpleNamespace
    from pagetables.operators.reports import semester_gaps
    rows = [("p1", 2, 1, "MANDATORY"), ("p1", 2, 2, "MANDATORY"), ("p1", 2, 4, "MANDATORY"),
            ("p1", 2, 9, "MANDATORY"), ("p1", 2, 3, "ELECTIVE"),
            ("p2", 1, 1, "MANDATORY"), ("p2", 1, 2, "MANDATORY"),
            ("p3", 0, 1, "MANDATORY"),
            ("p4", 99999999, 1, "MANDATORY"),
            ("p5", 2, 3, "ELECTIVE")]
    df = spark.createDataFrame(rows, "study_program_url string, study_program_duration int, "
                                     "course_semester int, course_type string")
    got = sorted(tuple(r) for r in semester_gaps(SimpleNamespace(curricula=lambda: df)).collect())
    assert got == [("p1", 2, 1, 3, 1), ("p4", 99999999, 199999997, 2, 0), ("p5", 2, 4, 1, 0)]


def test_index_changes_between_fetches(spark):
    from pagetables.operators.catalog import index_changes
    pages, seeds, sites = fixture_tables(spark)
    later = INDEX.replace('/program/d/mk"><span>Четврта', '/program/e/mk"><span>Петта')
    extra = spark.createDataFrame([(999, BASE + "/index", 1, T0 + dt.timedelta(days=1), 200, later),
                                   (998, BASE + "/index", 1, T0 + dt.timedelta(days=2), None, None)],
                                  pages.schema)
    got = [tuple(r) for r in index_changes(CatalogRun(pages.unionByName(extra), seeds, sites)).collect()]
    assert got == [(BASE + "/index", 999, T0 + dt.timedelta(days=1), 101, 2, 1, 1)]
