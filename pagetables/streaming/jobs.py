"""Structured Streaming versions of the crawl and catalog jobs.

The fetch log arrives as a stream of rows (``spark.readStream`` over its files);
seeds and sites are static.  Every job checkpoints its progress and state under a
folder it is given, runs until the available input is drained
(``trigger(availableNow=True)``), and can be restarted on the same folder without
losing or repeating input:

* stateless jobs append through ``foreachBatch`` to keyed tables whose readers take the
  newest rows (``pagetables.streaming.tables``), so a micro-batch replayed after a
  failure changes nothing;
* stateful jobs (first-seen course headers, hourly health windows) keep their state
  in the state store, which the checkpoint restores.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.functions.extract import page_extractor
from pagetables.functions.text import usable_page
from pagetables.operators.catalog import (DEFAULT_LAYOUT, HEADER_COLUMNS, STUDY_PROGRAM_COLUMNS,
                                          CURRICULA_COLUMNS, COURSE_COLUMNS, classify_entries,
                                          course_details_from, course_rows_from_sections, entries_from_parsed,
                                          enabled_seed_urls, kept_programs, section_rows_from_parsed)
from pagetables.plans.catalog_load import CatalogTables
from pagetables.streaming.tables import append_latest, latest_rows, read_keyed

PAGE_COLUMNS = ["fetch_id", "url", "site_id", "fetched_at", "status", "html"]


def _spread(stream: DataFrame, partitions: int | None) -> DataFrame:
    """Spread a micro-batch over ``partitions`` tasks before parsing (None keeps the
    source's own split, which is right when the source already has many files)."""
    return stream if not partitions else stream.repartition(partitions)


def _drain(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _version():
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


# --- latest fetch per URL -----------------------------------------------------------

def stream_current_pages(stream: DataFrame, work_dir: str) -> DataFrame:
    """Maintain url → latest fetch (fetch_id, site_id, fetched_at, status)."""
    table = f"{work_dir}/current_pages"

    def merge(batch: DataFrame, batch_id: int):
        upd = batch.groupBy("url").agg(F.max(F.struct(
            "fetched_at", "fetch_id", "site_id", "status")).alias("c")).select(
            "url", "c.fetch_id", "c.site_id", "c.fetched_at", "c.status",
            F.struct(F.col("c.fetched_at"), F.col("c.fetch_id")).alias("version"))
        append_latest(upd, table, ["url"], "version")

    _drain(stream.select("fetch_id", "url", "site_id", "fetched_at", "status").writeStream.foreachBatch(merge),
           f"{work_dir}/checkpoint_current_pages")
    return read_keyed(stream.sparkSession, table, ["url"], "version").select("url", "fetch_id", "site_id", "fetched_at", "status")


# --- hourly crawl health ------------------------------------------------------------

def stream_crawl_health(stream: DataFrame, work_dir: str, lateness: str = "4 days") -> DataFrame:
    """Hourly fetch counts per site with a bounded-lateness watermark.

    Duplicate deliveries are dropped by fetch_id within the watermark, windows are
    counted in the state store, and every update of a window replaces its row in the
    output table (counts only grow, so the largest is the newest).
    """
    table = f"{work_dir}/crawl_health"
    rows = (stream.select("fetch_id", "site_id", "fetched_at", "status")
            .withWatermark("fetched_at", lateness)
            .dropDuplicates(["fetch_id", "fetched_at"]))
    counts = rows.groupBy("site_id", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("status") == 200, 1)).alias("ok"),
        F.count(F.when(F.col("status").isNull() | (F.col("status") != 200), 1)).alias("failed"))

    def merge(batch: DataFrame, batch_id: int):
        upd = batch.select("site_id", F.col("w.start").alias("window_start"), "fetches", "ok", "failed")
        append_latest(upd, table, ["site_id", "window_start"], "fetches")

    _drain(counts.writeStream.outputMode("update").foreachBatch(merge), f"{work_dir}/checkpoint_crawl_health")
    return read_keyed(stream.sparkSession, table, ["site_id", "window_start"], "fetches").select(
        "site_id", "window_start", "fetches", "ok", "failed")


# --- crawl sessions -------------------------------------------------------------------

def crawl_sessions(fetches: DataFrame, pause: str = "1 hour") -> DataFrame:
    """(site_id, started_at, ended_at, fetches, urls, failed) of each run of a site's fetches without a longer pause.

    ``fetches`` has one row per fetch.  Fetches that fall into one period as long as the pause are of one
    session in any case, so only these periods are put in order, however many fetches a site has.
    """
    period = F.window("fetched_at", pause)["start"]
    periods = fetches.groupBy("site_id", period.alias("period")).agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    in_order = Window.partitionBy("site_id").orderBy("period")
    starts = F.coalesce(F.col("first") > F.lag("last").over(in_order) + F.expr(f"interval {pause}"), F.lit(True))
    numbered = periods.withColumn("new", starts.cast("int")).select("site_id", "period", F.sum("new").over(in_order).alias("session"))
    placed = fetches.withColumn("period", period).join(numbered, ["site_id", "period"])
    return placed.groupBy("site_id", "session").agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("ended_at"), F.count("*").alias("fetches"),
        F.count_distinct("url").alias("urls"), F.count_if(F.col("status").isNull() | (F.col("status") != 200)).alias("failed")).drop("session")


def stream_crawl_sessions(stream: DataFrame, work_dir: str, pause: str = "1 hour") -> DataFrame:
    """Sessions of all fetches that have arrived in the stream, however late.

    A late fetch can join two sessions, so fetches are kept without their bodies in a table under
    ``work_dir``, and sessions are formed from it.  A batch that is written again after a
    restart adds no fetch, as each fetch_id counts once.
    """
    table = f"{work_dir}/fetches"
    narrow = stream.select("fetch_id", "site_id", "fetched_at", "url", "status")
    _drain(narrow.writeStream.foreachBatch(lambda batch, _: batch.dropDuplicates(["fetch_id"]).write.mode("append").parquet(table)), f"{work_dir}/checkpoint_sessions")
    return crawl_sessions(stream.sparkSession.read.schema(narrow.schema).parquet(table).dropDuplicates(["fetch_id"]), pause)


# --- study programs and curricula from the latest usable fetches ----------------------

def _latest_usable(batch: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    usable = batch.where(usable_page())
    if urls is not None:
        usable = usable.join(urls, "url", "left_semi")
    return latest_rows(usable.withColumn("version", _version()), ["url"], "version").dropDuplicates(["fetch_id"])


def _seed_entries_batch(batch: DataFrame, seeds: DataFrame, sites: DataFrame, layout) -> DataFrame:
    """Entries of the newest usable index fetch of each seed in a batch, with a marker row
    per fetch so that a newer fetch with no entries still replaces older rows."""
    pages = _latest_usable(batch, enabled_seed_urls(seeds))
    parsed = pages.select("url", "fetch_id", "site_id", "fetched_at", "version",
                          page_extractor(entries=layout.index_spec())(F.col("html")).alias("parsed"))
    classified = classify_entries(entries_from_parsed(parsed), sites, layout)
    versions = parsed.select(F.col("url").alias("seed_url"), "version")
    rows = classified.join(versions, "seed_url").select(
        "seed_url", "site_id", "entry_pos", *STUDY_PROGRAM_COLUMNS, "language_ok", "version",
        F.lit(False).alias("marker"))
    markers = versions.select(
        "seed_url", F.lit(None).cast("bigint").alias("site_id"), F.lit(None).cast("int").alias("entry_pos"),
        *[F.lit(None).cast(t).alias(c) for c, t in zip(STUDY_PROGRAM_COLUMNS, ["string", "int", "string"])],
        F.lit(False).alias("language_ok"), "version", F.lit(True).alias("marker"))
    return rows.unionByName(markers)


def _program_rows_batch(batch: DataFrame, sites: DataFrame, layout, parse_partitions=None) -> DataFrame:
    """Course rows of the newest usable fetch of every page in a batch, with a marker row per
    fetch so that a newer fetch without courses still replaces older rows."""
    pages = _spread(_latest_usable(batch), parse_partitions)
    parsed = pages.select("url", "fetch_id", "site_id", "fetched_at", "version",
                          page_extractor(sections=layout.program_spec())(F.col("html")).alias("parsed"))
    rows = course_rows_from_sections(section_rows_from_parsed(parsed), sites)
    versions = parsed.select(F.col("url").alias("program_url"), "version")
    rows = rows.join(versions, "program_url").select(
        "program_url", "section_kind", "row_pos", "section_pos", *HEADER_COLUMNS, "course_semester", "version",
        F.lit(False).alias("marker"))
    markers = versions.select(
        "program_url", F.lit(None).cast("string").alias("section_kind"), F.lit(None).cast("int").alias("row_pos"),
        F.lit(None).cast("int").alias("section_pos"),
        *[F.lit(None).cast("string").alias(c) for c in HEADER_COLUMNS],
        F.lit(None).cast("int").alias("course_semester"), "version", F.lit(True).alias("marker"))
    return rows.unionByName(markers)


def stream_study_programs(stream: DataFrame, seeds: DataFrame, sites: DataFrame, work_dir: str,
                          layout=DEFAULT_LAYOUT) -> DataFrame:
    """Study programs of each seed's newest usable index fetch; bad entries to rejects."""
    table = f"{work_dir}/seed_entries"

    def merge(batch: DataFrame, batch_id: int):
        append_latest(_seed_entries_batch(batch, seeds, sites, layout), table, ["seed_url"], "version")

    _drain(stream.select(*PAGE_COLUMNS).writeStream.foreachBatch(merge), f"{work_dir}/checkpoint_programs")
    # Bad entries of each seed's current fetch, rewritten from the state after each run.
    study_program_stream_rejects(stream.sparkSession, work_dir).write.mode("overwrite").parquet(
        f"{work_dir}/rejects")
    return study_programs_from_entries(stream.sparkSession, work_dir)


def _seed_entries(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_keyed(spark, f"{work_dir}/seed_entries", ["seed_url"], "version")


def study_programs_from_entries(spark: SparkSession, work_dir: str) -> DataFrame:
    e = _seed_entries(spark, work_dir).where(~F.col("marker"))
    return kept_programs(e).select("seed_url", *STUDY_PROGRAM_COLUMNS)


def study_program_stream_rejects(spark: SparkSession, work_dir: str) -> DataFrame:
    e = _seed_entries(spark, work_dir).where(~F.col("marker") & F.col("language_ok"))
    bad = e.where(F.col("study_program_name").isNull() | F.col("study_program_duration").isNull())
    return bad.select(F.lit("study_programs").alias("stage"), F.col("study_program_url").alias("url"),
                      F.when(F.col("study_program_name").isNull(), "entry without name")
                      .otherwise("entry without valid duration").alias("reason"))


def stream_curricula(stream: DataFrame, seeds: DataFrame, sites: DataFrame, work_dir: str,
                     layout=DEFAULT_LAYOUT, parse_partitions: int | None = None) -> DataFrame:
    """Curricula from the newest usable fetch of each program page, joined with programs
    known from index pages — in either arrival order."""
    entries, rows = f"{work_dir}/seed_entries", f"{work_dir}/program_rows"

    def merge(batch: DataFrame, batch_id: int):
        batch = batch.persist()
        append_latest(_seed_entries_batch(batch, seeds, sites, layout), entries, ["seed_url"], "version")
        append_latest(_program_rows_batch(batch, sites, layout, parse_partitions), rows, ["program_url"], "version")
        batch.unpersist()

    _drain(stream.select(*PAGE_COLUMNS).writeStream.foreachBatch(merge), f"{work_dir}/checkpoint_curricula")
    spark = stream.sparkSession
    programs = study_programs_from_entries(spark, work_dir).select(*STUDY_PROGRAM_COLUMNS).distinct()
    course_rows = read_keyed(spark, rows, ["program_url"], "version").where(
        ~F.col("marker") & F.col("course_semester").isNotNull() & F.col("course_url").isNotNull())
    j = programs.join(course_rows, programs.study_program_url == course_rows.program_url)
    return j.select(*STUDY_PROGRAM_COLUMNS, *HEADER_COLUMNS, "course_semester",
                    F.col("section_kind").alias("course_type")).select(*CURRICULA_COLUMNS)


# --- first-seen course headers and courses ------------------------------------------

def stream_course_headers(stream: DataFrame, seeds: DataFrame, sites: DataFrame, work_dir: str,
                          layout=DEFAULT_LAYOUT, parse_partitions: int | None = None) -> DataFrame:
    """Emit each course header once, the first time any usable program fetch forms it.

    A stream-stream join pairs program URLs (from any usable index fetch of an
    enabled seed) with course rows (from any usable fetch), whichever arrives first;
    ``dropDuplicates`` on the header keeps every header seen for ever.  Both are
    state-store operators restored from the checkpoint, and the file sink commits
    each batch exactly once.
    """
    usable = stream.select(*PAGE_COLUMNS).where(usable_page())
    seed_urls = enabled_seed_urls(seeds)
    index = usable.join(seed_urls, "url", "left_semi").select(
        "url", "fetch_id", "site_id", "fetched_at",
        page_extractor(entries=layout.index_spec())(F.col("html")).alias("parsed"))
    programs = kept_programs(classify_entries(entries_from_parsed(index), sites, layout)).select(
        F.col("study_program_url").alias("program_url")).dropDuplicates(["program_url"])
    parsed = _spread(usable, parse_partitions).select(
        "url", "fetch_id", "site_id", "fetched_at",
        page_extractor(sections=layout.program_spec())(F.col("html")).alias("parsed"))
    rows = course_rows_from_sections(section_rows_from_parsed(parsed), sites).where(
        F.col("course_semester").isNotNull() & F.col("course_url").isNotNull()).select(
        F.col("program_url").alias("row_program_url"), *HEADER_COLUMNS)
    # Before the join, so that its state holds each row of a page once, however often it is fetched.
    rows = rows.dropDuplicates(["row_program_url", *HEADER_COLUMNS])
    headers = programs.join(rows, programs.program_url == rows.row_program_url).select(
        *HEADER_COLUMNS).dropDuplicates(HEADER_COLUMNS)
    out = f"{work_dir}/course_headers"
    _drain(headers.writeStream.format("parquet").option("path", out).outputMode("append"),
           f"{work_dir}/checkpoint_headers")
    return stream.sparkSession.read.parquet(out)


def stream_courses(stream: DataFrame, seeds: DataFrame, sites: DataFrame, work_dir: str, tables: CatalogTables,
                   layout=DEFAULT_LAYOUT, parse_partitions: int | None = None) -> DataFrame:
    """Append a row to the courses table for every streamed header whose course page has arrived.

    Headers and the newest details of each course page wait for each other in tables under
    ``work_dir``, whichever arrives first.  Once the available input is drained, the rows go to
    the courses table as one run, whose id belongs to ``work_dir``: a restart on that
    folder replaces the run's rows, so none is lost or repeated.  Returns these rows.
    """
    spark = stream.sparkSession
    headers = stream_course_headers(stream, seeds, sites, work_dir, layout, parse_partitions)
    pages_table = f"{work_dir}/course_pages"

    def merge(batch: DataFrame, batch_id: int):
        pages = _spread(batch.where(usable_page()), parse_partitions)
        parsed = pages.select("url", "fetch_id", "site_id", "fetched_at",
                              page_extractor(course=layout.course_spec())(F.col("html")).alias("parsed"))
        details = course_details_from(parsed).withColumn("version", _version())
        append_latest(details.dropDuplicates(["url", "fetch_id"]), pages_table, ["url"], "version")

    _drain(stream.select(*PAGE_COLUMNS).writeStream.foreachBatch(merge), f"{work_dir}/checkpoint_course_pages")
    details = read_keyed(spark, pages_table, ["url"], "version")
    j = headers.join(details, headers.course_url == details.url).where(
        F.col("course_name_en").isNotNull() & F.col("course_competence").isNotNull()
        & F.col("course_content").isNotNull())
    courses = j.select(F.coalesce(F.col("code_from_name"), F.col("course_code")).alias("course_code"),
                       "course_name_mk", "course_name_en", "course_url", "course_professors",
                       "course_prerequisites", "course_competence", "course_content")
    run_id = int(hashlib.sha256(work_dir.encode()).hexdigest()[:15], 16)
    tables.ensure()
    tables.write_run(courses, "courses", run_id)
    return spark.table(tables.table("courses")).where(F.col("load_id") == run_id).select(*COURSE_COLUMNS)
