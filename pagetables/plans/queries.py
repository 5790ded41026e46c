"""Ready-made jobs over a folder of crawl tables: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``site_pages``, ``crawl_seeds``, ``sites`` and ``course_history``
as Parquet.  Every job reads whole tables.  Jobs that parse pages, write tables or iterate
do that work when called, under the session's checkpoint folder; the rest of each result
is lazy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pagetables.operators import crawl, history, links, reports
from pagetables.operators.boilerplate import page_boilerplate
from pagetables.operators.catalog import (CatalogRun, course_details_from, course_page_extras, enabled_seed_urls, program_page_changes,
                                          site_page_kinds)
from pagetables.operators.extraction import extract_elements
from pagetables.operators.pages import materialize, url_set
from pagetables.operators.prerequisites import program_prerequisites
from pagetables.operators.recrawl import recrawl_schedule
from pagetables.plans.backfill import run_backfill
from pagetables.plans.catalog_load import CatalogTables, StopRun, load_table, new_run_id, run_catalog_load
from pagetables.session import work_path
from pagetables.sources.fetch import stored_responses
from pagetables.sources.tables import CrawlTables

#: Session setting with the namespace of the catalog tables that load jobs append to.
NAMESPACE_SETTING = "spark.pagetables.namespace"


def catalog_run(spark: SparkSession, data_dir: str) -> CatalogRun:
    t = CrawlTables(spark, data_dir)
    return CatalogRun(t.site_pages, t.crawl_seeds, t.sites)


def index_run(spark: SparkSession, data_dir: str) -> CatalogRun:
    """A run over the seeds' own pages only, for jobs that need no others parsed."""
    t = CrawlTables(spark, data_dir)
    return CatalogRun(t.site_pages.join(enabled_seed_urls(t.crawl_seeds), "url", "left_semi"), t.crawl_seeds, t.sites)


def _tables(spark: SparkSession, kind: str) -> CatalogTables:
    """The catalog tables of the namespace that the session names; without one, fresh tables."""
    namespace = spark.conf.get(NAMESPACE_SETTING, None)
    if namespace:
        return CatalogTables(spark, namespace)
    return CatalogTables(spark, f"catalog_{uuid.uuid4().hex[:10]}", work_path(spark, kind))


# --- fetch log --------------------------------------------------------------------

def current_pages_job(spark, data_dir):
    return crawl.current_page_snapshot(CrawlTables(spark, data_dir).site_pages)


def fetch_failures_job(spark, data_dir):
    return crawl.fetch_failures(CrawlTables(spark, data_dir).site_pages)


def duplicate_fetches_job(spark, data_dir):
    return crawl.duplicate_fetches(CrawlTables(spark, data_dir).site_pages)


def truncated_pages_job(spark, data_dir):
    return crawl.truncated_pages(CrawlTables(spark, data_dir).site_pages)


def stale_pages_job(spark, data_dir):
    return crawl.stale_pages(CrawlTables(spark, data_dir).site_pages)


def recrawl_changes_job(spark, data_dir):
    return crawl.recrawl_changes(CrawlTables(spark, data_dir).site_pages)


def crawl_health_daily_job(spark, data_dir):
    return crawl.crawl_health_daily(CrawlTables(spark, data_dir).site_pages)


def approx_distinct_urls_job(spark, data_dir):
    return crawl.approx_distinct_urls(CrawlTables(spark, data_dir).site_pages)


def approx_page_size_quantiles_job(spark, data_dir):
    return crawl.approx_page_size_quantiles(CrawlTables(spark, data_dir).site_pages)


# --- pages and links --------------------------------------------------------------

def page_titles_job(spark, data_dir):
    return links.page_titles(CrawlTables(spark, data_dir).site_pages)


def page_links_job(spark, data_dir):
    t = CrawlTables(spark, data_dir)
    return links.page_links(t.site_pages, t.sites)


def inlink_counts_job(spark, data_dir):
    t = CrawlTables(spark, data_dir)
    return links.inlink_counts(t.site_pages, t.sites)


def dangling_links_job(spark, data_dir):
    t = CrawlTables(spark, data_dir)
    return links.dangling_links(t.site_pages, t.sites)


def _reached(spark, data_dir):
    t = CrawlTables(spark, data_dir)
    seeds = url_set(t.crawl_seeds.where(F.col("enabled")), "seed_url")
    work_path(spark, "reach")  # makes sure the checkpoint folder is configured
    return t, links.reachable_pages(t.site_pages, t.sites, seeds)


def reachable_pages_job(spark, data_dir):
    return _reached(spark, data_dir)[1]


def unreached_pages_job(spark, data_dir):
    t, reached = _reached(spark, data_dir)
    return links.unreached_pages(t.site_pages, reached)


def page_rank_job(spark, data_dir):
    """How much each stored page matters, by the pages that link to it."""
    t = CrawlTables(spark, data_dir)
    return links.page_rank(t.site_pages, t.sites)


def page_boilerplate_job(spark, data_dir):
    """Every stored page's text without what its site repeats."""
    return page_boilerplate(CrawlTables(spark, data_dir).site_pages, work_path(spark, "boilerplate"))


def recrawl_schedule_job(spark, data_dir):
    """The tenth of all URLs to fetch next, by the chance that each has changed."""
    t = CrawlTables(spark, data_dir)
    return recrawl_schedule(t.site_pages.unionByName(t.archived_pages))


# --- catalog ------------------------------------------------------------------------

def seed_pages_job(spark, data_dir):
    return catalog_run(spark, data_dir).seed_pages().select("seed_url", "fetch_id", "fetched_at", "status", "usable")


def seed_status_job(spark, data_dir):
    return reports.seed_status(index_run(spark, data_dir))


def index_entries_job(spark, data_dir):
    return index_run(spark, data_dir).index_entries().select(
        "seed_url", "entry_pos", "name", "duration_text", "href")


def study_programs_job(spark, data_dir):
    return index_run(spark, data_dir).study_programs()


def load_study_programs_job(spark, data_dir):
    return load_table(index_run(spark, data_dir), _tables(spark, "load"), "study_programs")


def attach_pages_job(spark, data_dir):
    run = catalog_run(spark, data_dir)
    return run.study_programs().join(run.program_pages(), "study_program_url", "left").select(
        "study_program_url", "fetch_id", "status")


def program_sections_job(spark, data_dir):
    r = catalog_run(spark, data_dir).program_rows()
    return r.select("program_url", "section_kind", "section_pos", "row_pos", "heading", "cells",
                    (F.col("code").isNotNull() & F.col("link_text").isNotNull()).alias("is_course"))


def _typed_course_rows(spark, data_dir, kind):
    r = catalog_run(spark, data_dir).course_rows()
    return r.where((F.col("section_kind") == kind) & F.col("course_semester").isNotNull()
                   & F.col("course_url").isNotNull()).select(
        F.col("program_url").alias("study_program_url"), "course_code", "course_name_mk", "course_url",
        "course_semester")


def mandatory_courses_job(spark, data_dir):
    return _typed_course_rows(spark, data_dir, "MANDATORY")


def elective_courses_job(spark, data_dir):
    return _typed_course_rows(spark, data_dir, "ELECTIVE")


def load_curricula_job(spark, data_dir):
    return load_table(catalog_run(spark, data_dir), _tables(spark, "load"), "curricula")


def course_headers_job(spark, data_dir):
    return catalog_run(spark, data_dir).course_headers()


def distinct_headers_job(spark, data_dir):
    c = catalog_run(spark, data_dir).curricula()
    return c.groupBy("course_code", "course_name_mk", "course_url").agg(
        F.count_distinct("study_program_url").alias("programs"))


def course_details_job(spark, data_dir):
    d = catalog_run(spark, data_dir).course_details()
    return d.select("url", "code_from_name", "course_name_en", "course_professors", "course_prerequisites",
                    "course_competence", "course_content")


def load_courses_job(spark, data_dir):
    return load_table(catalog_run(spark, data_dir), _tables(spark, "load"), "courses")


def catalog_load_job(spark, data_dir):
    return run_catalog_load(catalog_run(spark, data_dir), _tables(spark, "load"))


def catalog_load_resume_job(spark, data_dir):
    """Stop a run after its first table, restart it with the same id, count its rows."""
    run = catalog_run(spark, data_dir)
    tables = _tables(spark, "resume")
    run_id = new_run_id()
    try:
        run_catalog_load(run, tables, run_id, stop_after="study_programs")
    except StopRun:
        pass
    run_catalog_load(run, tables, run_id)
    return tables.rows_for_run(run_id)


def catalog_backfill_job(spark, data_dir):
    """The catalog runs that a weekly schedule would have made, appended to one set of tables."""
    return run_backfill(catalog_run(spark, data_dir), _tables(spark, "backfill"))


def program_prerequisites_job(spark, data_dir):
    """Per study program, which courses must be passed before which others."""
    run = catalog_run(spark, data_dir)
    return program_prerequisites(materialize(run.curricula()), run.courses())


def catalog_rejects_job(spark, data_dir):
    return catalog_run(spark, data_dir).rejects()


def index_changes_job(spark, data_dir):
    from pagetables.operators.catalog import index_changes
    return index_changes(index_run(spark, data_dir))


def course_page_extras_job(spark, data_dir):
    return course_page_extras(catalog_run(spark, data_dir).course_details())


def page_code_mismatch_job(spark, data_dir):
    run = catalog_run(spark, data_dir)
    pairs = run.curricula().select("course_url", F.col("course_code").alias("curricula_code")).distinct()
    extras = course_page_extras(run.course_details())
    j = pairs.join(extras, pairs.course_url == extras.url)
    return j.where(F.col("page_code").isNull() | (F.col("page_code") != F.col("curricula_code"))).select(
        "course_url", "curricula_code", "page_code").distinct()


def course_detail_changes_job(spark, data_dir):
    """Per course URL with two or more good fetches: distinct values of each field."""
    run = catalog_run(spark, data_dir)
    d = course_details_from(run.fetches().where("usable"))
    fields = {"name_en_values": "course_name_en", "professors_values": "course_professors",
              "prerequisites_values": "course_prerequisites", "competence_values": "course_competence",
              "content_values": "course_content"}
    out = d.groupBy("url").agg(F.count(F.lit(1)).alias("good_fetches"),
                               *[F.count_distinct(F.struct(c)).alias(n) for n, c in fields.items()])
    out = out.where(F.col("good_fetches") >= 2)
    changed = F.greatest(*[F.col(n) for n in fields]) > 1
    return out.withColumn("changed", changed)


def refetch_frontier_job(spark, data_dir):
    run = catalog_run(spark, data_dir)
    frontier = (run.seed_urls()
                .unionByName(url_set(run.study_programs(), "study_program_url"))
                .unionByName(url_set(run.distinct_headers(), "course_url")).distinct())
    j = frontier.join(run.current(), "url", "left")
    reason = (F.when(F.col("fetch_id").isNull(), "missing").when(F.col("status").isNull(), "transport")
              .when(F.col("status").between(500, 599), "server"))
    return j.select("url", reason.alias("reason"),
                    F.when(F.col("status").between(500, 599), F.col("status")).alias("last_status")).where(
        F.col("reason").isNotNull())


def fetch_pages_job(spark, data_dir):
    """The newest answer that any stored fetch has for each URL that should be fetched again."""
    t = CrawlTables(spark, data_dir)
    return stored_responses(refetch_frontier_job(spark, data_dir), t.site_pages.unionByName(t.archived_pages))


def _report(fn, over=None):
    def job(spark, data_dir):
        return fn((over or catalog_run)(spark, data_dir))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


programs_per_site_job = _report(reports.programs_per_site, index_run)
program_course_counts_job = _report(reports.program_course_counts)
semester_load_job = _report(reports.semester_load)
course_reuse_job = _report(reports.course_reuse)
top_shared_courses_job = _report(reports.top_shared_courses)
code_collisions_job = _report(reports.code_collisions)
code_mismatch_job = _report(reports.code_mismatch)
orphan_course_pages_job = _report(reports.orphan_course_pages)
broken_course_links_job = _report(reports.broken_course_links)
duplicate_programs_job = _report(reports.duplicate_programs, index_run)
semester_conflicts_job = _report(reports.semester_conflicts)
semester_gaps_job = _report(reports.semester_gaps)
site_catalog_summary_job = _report(reports.site_catalog_summary)
professor_load_job = _report(reports.professor_load)
domain_checks_job = _report(reports.domain_checks)
code_repairs_job = _report(reports.code_repairs)
course_type_from_flag_job = _report(reports.course_types_from_flags)
approx_distinct_headers_job = _report(reports.approx_distinct_headers)
program_overlap_job = _report(reports.program_overlap)


study_guide_job = _report(reports.study_guide)


def program_page_changes_job(spark, data_dir):
    """Course rows added to and removed from program pages, over the live and the archived fetch log."""
    t = CrawlTables(spark, data_dir)
    run = index_run(spark, data_dir)
    columns = run.pages.columns
    log = t.site_pages.select(columns).unionByName(t.archived_pages.select(columns))
    # Only program pages are compared, so no others are parsed.
    log = log.join(materialize(run.program_urls()), "url", "left_semi")
    return program_page_changes(run, CatalogRun(log, t.crawl_seeds, t.sites))


def site_page_kinds_job(spark, data_dir):
    return site_page_kinds(CrawlTables(spark, data_dir).site_pages)


#: Elements that most web pages share, by field name.
PAGE_ELEMENTS = {"title": "title", "menu": "nav > ul > li > a", "heading": "article > h1", "ad": "div.ad", "footer": "footer"}


def extract_records_job(spark, data_dir, fields=None):
    """Elements of the raw ``pages`` table that the selectors in ``fields`` find, one row each."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_elements(pages, "html", fields or PAGE_ELEMENTS, ["page_id"])


# --- course history -----------------------------------------------------------------

def latest_course_state_job(spark, data_dir):
    return history.latest_course_state(CrawlTables(spark, data_dir).course_history)


def history_versions_job(spark, data_dir):
    return history.history_versions(CrawlTables(spark, data_dir).course_history)


def rerun_loads_job(spark, data_dir):
    return history.rerun_loads(CrawlTables(spark, data_dir).course_history)


def course_scd2_job(spark, data_dir):
    return history.course_scd2(CrawlTables(spark, data_dir).course_history)


def history_conformance_job(spark, data_dir):
    return history.history_conformance(CrawlTables(spark, data_dir).course_history)


def load_changes_job(spark, data_dir):
    return history.load_changes(CrawlTables(spark, data_dir).course_history)


def upsert_courses_job(spark, data_dir):
    """Merge a fresh catalog run into the course table's current state, in one commit."""
    from pagetables.plans.course_state import CourseStateTable, initial_state
    t = CrawlTables(spark, data_dir)
    state = CourseStateTable(spark, f"course_state_{uuid.uuid4().hex[:10]}", work_path(spark, "course-state"))
    state.create(initial_state(history.latest_course_state(t.course_history)))
    state.merge(CatalogRun(t.site_pages, t.crawl_seeds, t.sites).courses())
    return state.read()


def crawl_vs_history_diff_job(spark, data_dir):
    t = CrawlTables(spark, data_dir)
    old = history.latest_course_state(t.course_history)
    new = CatalogRun(t.site_pages, t.crawl_seeds, t.sites).courses()
    return history.diff_course_sets(old, new)


# --- streaming ------------------------------------------------------------------------

def _stream_inputs(spark, data_dir, kind):
    from pagetables.streaming import jobs as streaming  # imported lazily: only streaming jobs need it
    t = CrawlTables(spark, data_dir)
    return streaming, t, t.site_pages_stream(), work_path(spark, kind)


def stream_current_pages_job(spark, data_dir):
    streaming, _, stream, work = _stream_inputs(spark, data_dir, "stream-current")
    return streaming.stream_current_pages(stream, work)


def stream_crawl_health_job(spark, data_dir):
    streaming, _, stream, work = _stream_inputs(spark, data_dir, "stream-health")
    return streaming.stream_crawl_health(stream, work)


def crawl_sessions_job(spark, data_dir):
    streaming, _, stream, work = _stream_inputs(spark, data_dir, "stream-sessions")
    return streaming.stream_crawl_sessions(stream, work)


def stream_study_programs_job(spark, data_dir):
    streaming, t, stream, work = _stream_inputs(spark, data_dir, "stream-programs")
    return streaming.stream_study_programs(stream, t.crawl_seeds, t.sites, work)


def stream_curricula_job(spark, data_dir):
    streaming, t, stream, work = _stream_inputs(spark, data_dir, "stream-curricula")
    return streaming.stream_curricula(stream, t.crawl_seeds, t.sites, work,
                                      parse_partitions=spark.sparkContext.defaultParallelism)


def stream_course_headers_job(spark, data_dir):
    streaming, t, stream, work = _stream_inputs(spark, data_dir, "stream-headers")
    return streaming.stream_course_headers(stream, t.crawl_seeds, t.sites, work,
                                           parse_partitions=spark.sparkContext.defaultParallelism)


def stream_courses_job(spark, data_dir):
    streaming, t, stream, work = _stream_inputs(spark, data_dir, "stream-courses")
    return streaming.stream_courses(stream, t.crawl_seeds, t.sites, work, _tables(spark, "stream-load"),
                                    parse_partitions=spark.sparkContext.defaultParallelism)
