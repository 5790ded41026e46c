"""Fetch-log and course-history jobs against their DuckDB reference SQL."""

import collections
import datetime as dt
import os

import duckdb
import pytest

from pagetables.operators import crawl, history
from pagetables.plans import queries as q

CASES = [
    (q.current_pages_job, crawl.CURRENT_PAGES_SQL),
    (q.fetch_failures_job, crawl.FETCH_FAILURES_SQL),
    (q.duplicate_fetches_job, crawl.DUPLICATE_FETCHES_SQL),
    (q.truncated_pages_job, crawl.TRUNCATED_PAGES_SQL),
    (q.stale_pages_job, crawl.STALE_PAGES_SQL),
    (q.recrawl_changes_job, crawl.RECRAWL_CHANGES_SQL),
    (q.crawl_health_daily_job, crawl.CRAWL_HEALTH_DAILY_SQL),
    (q.latest_course_state_job, history.LATEST_COURSE_STATE_SQL),
    (q.history_versions_job, history.HISTORY_VERSIONS_SQL),
]


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["site_pages", "crawl_seeds", "sites", "course_history"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, duck, job, sql):
    assert bag(job(spark, folder).collect()) == bag(duck.execute(sql).fetchall())
