"""Plan shapes that matter at scale: pruned scans, and HTML kept out of shuffles."""

import pytest

from pagetables.functions.extract import FirstText, page_extractor
from pagetables.operators import crawl
from pagetables.operators.pages import parsed_fetches
from pagetables.plans import queries as q
from pagetables.sources.tables import CrawlTables


def nodes(df):
    out, stack = [], [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
            continue
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


def output_names(node):
    attrs = node.output()
    return {attrs.apply(i).name() for i in range(attrs.size())}


def shuffled_columns(df):
    cols = set()
    for n in nodes(df):
        if n.nodeName() in ("Exchange", "ShuffleExchange"):
            cols |= output_names(n)
    return cols


def scanned_columns(df):
    cols = set()
    for n in nodes(df):
        if "Scan" in n.nodeName():
            cols |= output_names(n)
    return cols


@pytest.mark.parametrize("job", [q.current_pages_job, q.crawl_health_daily_job, q.approx_distinct_urls_job,
                                 q.refetch_frontier_job, q.latest_course_state_job])
def test_narrow_reports_never_read_html(spark, sf001, job):
    assert "html" not in scanned_columns(job(spark, sf001))


@pytest.mark.parametrize("job", [q.truncated_pages_job, q.recrawl_changes_job, q.duplicate_fetches_job,
                                 q.approx_page_size_quantiles_job])
def test_body_reports_never_shuffle_html(spark, sf001, job):
    df = job(spark, sf001)
    assert "html" in scanned_columns(df)
    assert "html" not in shuffled_columns(df)


def test_bodies_are_shuffled_once_to_be_parsed(spark, sf001):
    # Dealing fetches out to all cores is the one shuffle of bodies, whatever their column is called there.
    df = parsed_fetches(CrawlTables(spark, sf001).site_pages, page_extractor(title=FirstText("title")))
    assert "html" in scanned_columns(df)
    narrow = {"url", "fetch_id", "site_id", "fetched_at", "status", "usable", "parsed"}
    wide = [n for n in nodes(df) if n.nodeName() in ("Exchange", "ShuffleExchange") and output_names(n) - narrow]
    assert len(wide) == 1 and "REPARTITION" in wide[0].toString()


def test_seed_pages_are_found_without_parsing(spark, sf001):
    df = q.seed_pages_job(spark, sf001)
    assert not [n for n in nodes(df) if "Python" in n.nodeName() or "ArrowEval" in n.nodeName()]
    assert not shuffled_columns(df) & {"html", "body", "parsed"}


@pytest.mark.parametrize("table", ["study_programs", "curricula", "courses", "rejects"])
def test_catalog_tables_share_one_parse(spark, sf001, table):
    run = q.catalog_run(spark, sf001)
    run.fetches()
    run.pages = None
    assert "html" not in scanned_columns(getattr(run, table)())


def test_status_filter_reaches_the_scan(spark, sf001):
    df = crawl.good_fetches(CrawlTables(spark, sf001).site_pages).select("url")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)" in plan or "EqualTo(status,200)" in plan
