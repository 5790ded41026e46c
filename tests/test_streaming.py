"""Streaming jobs over the fetch log split into arrival-ordered files, with restarts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagetables.operators.crawl import current_page_snapshot
from pagetables.sources.tables import CrawlTables
from pagetables.streaming import jobs
from pagetables.streaming.tables import append_latest, read_keyed
from test_catalog_fixture import BASE, T0, fixture_tables


def feed(src_dir, dst, parts):
    """Split the fetch log into ``parts`` files in stored order; yield after each."""
    table = pq.read_table(os.path.join(src_dir, "site_pages.parquet"))
    step = -(-table.num_rows // parts)
    os.makedirs(dst, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst, f"part-{i:03d}.parquet"))
        yield i


@pytest.fixture()
def crawl(spark, sf001):
    return CrawlTables(spark, sf001)


def stream_of(spark, crawl, folder):
    return spark.readStream.schema(crawl.site_pages.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_pages_stream_equals_batch_across_restarts(spark, crawl, sf001, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    for i in feed(sf001, src, 4):
        if i in (1, 3):  # run (and stop) after the second and the last file arrive
            out = jobs.stream_current_pages(stream_of(spark, crawl, src), work)
    batch = current_page_snapshot(crawl.site_pages).drop("fetches")
    assert rows(out) == rows(batch)


def test_course_headers_emitted_once_across_restarts(spark, crawl, sf001, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    for i in feed(sf001, src, 3):
        out = jobs.stream_course_headers(stream_of(spark, crawl, src), crawl.crawl_seeds, crawl.sites, work)
    got = [tuple(r) for r in out.collect()]
    assert len(got) == len(set(got)) > 0
    all_at_once = jobs.stream_course_headers(stream_of(spark, crawl, src), crawl.crawl_seeds, crawl.sites,
                                             str(tmp_path / "work2"))
    assert sorted(got) == rows(all_at_once)


def test_crawl_health_counts_each_fetch_once(spark, crawl, sf001, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    for i in feed(sf001, src, 2):
        out = jobs.stream_crawl_health(stream_of(spark, crawl, src), work)
    pages = crawl.site_pages.dropDuplicates(["fetch_id"])
    expected = pages.groupBy("site_id", F.date_trunc("hour", "fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)), F.count(F.when(F.col("status") == 200, 1)),
        F.count(F.when(F.col("status").isNull() | (F.col("status") != 200), 1)))
    assert rows(out) == rows(expected)


def test_study_programs_stream_keeps_latest_usable_fetch(spark, crawl, sf001, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    for i in feed(sf001, src, 3):
        out = jobs.stream_study_programs(stream_of(spark, crawl, src), crawl.crawl_seeds, crawl.sites, work)
    once = jobs.stream_study_programs(stream_of(spark, crawl, src), crawl.crawl_seeds, crawl.sites,
                                      str(tmp_path / "w2"))
    assert rows(out) == rows(once) and len(rows(out)) > 0
    rejects = spark.read.parquet(str(tmp_path / "work" / "rejects"))
    assert rejects.columns == ["stage", "url", "reason"]


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_newer_page_without_courses_replaces_rows_however_input_is_batched(spark, tmp_path, files_per_batch):
    pages, seeds, sites = fixture_tables(spark)
    src = str(tmp_path / "in")
    pages.coalesce(1).write.parquet(src)
    newer = spark.createDataFrame(
        [(900, BASE + "/program/a/mk", 1, T0 + dt.timedelta(days=1), 200, "<html><body><p>closed</p></body></html>")], pages.schema)
    newer.coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(pages.schema).option("maxFilesPerTrigger", files_per_batch).parquet(src)
    out = jobs.stream_curricula(stream, seeds, sites, str(tmp_path / "work"))
    assert [r.course_url for r in out.collect()] == [BASE + "/subject/20"]


def test_keyed_table_reads_newest_rows_once_after_a_batch_is_repeated(spark, tmp_path):
    path, columns = str(tmp_path / "table"), "key string, version int, value string"
    old = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("b", 1, "z")], columns)
    new = spark.createDataFrame([("a", 2, "w"), ("a", 1, "late")], columns)
    for batch in (old, new, new, old):
        append_latest(batch, path, ["key"], "version")
    assert rows(read_keyed(spark, path, ["key"], "version")) == [("a", 2, "w"), ("b", 1, "z")]
