"""Pages of a single file are parsed by several tasks."""

import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from pagetables.operators import catalog
from pagetables.operators.pages import parsed_fetches
from pagetables.plans import queries


def test_pages_of_one_partition_are_parsed_by_several_tasks(spark):
    rows = [(f"u{i}", i, 1, 0, 200, os.urandom(100_000).hex()) for i in range(60)]
    pages = spark.createDataFrame(rows, "url string, fetch_id long, site_id int, fetched_at long, status int, html string").coalesce(1)
    task = F.udf(lambda body: TaskContext.get().partitionId(), "int")
    found = parsed_fetches(pages, task).collect()
    assert len(found) == 60 and len({r.parsed for r in found}) > 1


def test_pages_that_compress_well_are_parsed_by_several_tasks(spark):
    rows = [(f"u{i}", i, 1, 0, 200, "<p>" * 30_000) for i in range(60)]
    pages = spark.createDataFrame(rows, "url string, fetch_id long, site_id int, fetched_at long, status int, html string").coalesce(1)
    task = F.udf(lambda body: TaskContext.get().partitionId(), "int")
    assert len({r.parsed for r in parsed_fetches(pages, task).collect()}) > 4


def test_program_changes_parse_only_index_and_program_pages(spark, sf0001, monkeypatch):
    parsed = []

    def noted(pages, extractor):
        parsed.append(pages.select("url").distinct().count())
        return parsed_fetches(pages, extractor)

    monkeypatch.setattr(catalog, "parsed_fetches", noted)
    assert queries.program_page_changes_job(spark, sf0001).columns[0] == "study_program_url"
    assert 0 < sum(parsed) < spark.read.parquet(f"{sf0001}/site_pages.parquet").select("url").distinct().count()
