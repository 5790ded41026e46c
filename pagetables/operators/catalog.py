"""The course-catalog jobs: index pages → study programs → curricula → courses.

A site publishes index pages listing study programs; each program page lists its
courses in mandatory sections (one per semester, with a semester heading) and an
elective section (with a semester cell per row); each course page holds a details
table.  ``CatalogRun`` turns the fetch log into the three catalog tables and the
rows it had to leave out (rejects):

* ``study_programs``  — one row per kept index entry (link ends with the language
  suffix), repeats kept.
* ``curricula``       — one row per course row per program row, codes repaired.
* ``courses``         — one row per distinct course header that has a usable course
  page with its required fields, after the English-name code repair.
* ``rejects``         — (stage, url, reason) for every seed, program, row or header
  left out.

The first table asked for parses every usable fetch once, for all page kinds, and stores
the narrow result; every stage reads that.  Everything after the parse is native Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetables.functions.extract import Field, FirstRecord, Records, Sections, page_extractor
from pagetables.functions.text import parse_int, repair_code, season_from_text, strip_text
from pagetables.operators.pages import (current_fetches, current_pages, materialize, parsed_fetches,
                                        stored, url_set)


@dataclass(frozen=True)
class SiteLayout:
    """Where each field sits on the site's pages (CSS selectors) and the site rules."""

    # Index page: one entry per study program.
    entry: str = "div > div > div > div > div > ul > li > div"
    entry_link: str = "a[href]"
    entry_name: str = "span:nth-child(1)"
    entry_duration: str = "span:nth-child(2)"
    # Program page: mandatory and elective sections and their rows.
    mandatory_section: str = ".col-md-6.col-sm-12"
    elective_section: str = ".col-md-12.col-sm-12"
    section_row: str = "tr"
    row_code: str = "td:nth-child(1)"
    row_link: str = "td:nth-child(2) > a"
    row_semester: str = "td:nth-child(3)"
    section_heading: str = "h3 > span"
    # Course page: the details table and the cells read from it.
    course_table: str = "table.table.table-striped.table-bordered.table-sm"
    course_name_en: str = "tr:nth-child(1) > td:nth-child(3) > p:nth-child(2) > span"
    course_professors: str = "tr:nth-child(7) > td:nth-child(3)"
    course_prerequisites: str = "tr:nth-child(8) > td:nth-child(3)"
    course_competence: str = "tr:nth-child(9) > td:nth-child(2) > p:nth-child(3)"
    course_content: str = "tr:nth-child(10) > td:nth-child(2) > p:nth-child(3)"
    # Course page fields the default tables do not store.
    page_name_mk: str = "tr:nth-child(1) > td:nth-child(3) > p:nth-child(1) > b"
    page_code: str = "tr:nth-child(2) > td:nth-child(3) > p > span"
    canonical_link: str = "head > link:nth-child(7)"
    academic_year: str = "tr:nth-child(6) > td:nth-child(2) > p:nth-child(2) > span:nth-child(1)"
    season: str = "tr:nth-child(6) > td:nth-child(2) > p:nth-child(2) > span:nth-child(2)"
    # Programs kept from the index: link ends with this (case-sensitive).
    language_suffix: str = "mk"

    def index_spec(self):
        return Records(self.entry, (
            Field("name", self.entry_name),
            Field("duration_text", self.entry_duration),
            Field("href", self.entry_link, attribute="href"),
        ))

    def program_spec(self):
        return Sections(
            (("MANDATORY", self.mandatory_section), ("ELECTIVE", self.elective_section)),
            self.section_heading, self.section_row, (
                Field("code", self.row_code),
                Field("link_text", self.row_link),
                Field("link_href", self.row_link, attribute="href"),
                Field("semester_text", self.row_semester),
            ))

    def course_spec(self):
        fields = [
            Field("name_en", self.course_name_en),
            Field("professors", self.course_professors),
            Field("prerequisites", self.course_prerequisites),
            Field("competence", self.course_competence),
            Field("content", self.course_content),
            Field("page_name_mk", self.page_name_mk),
            Field("page_code", self.page_code),
            Field("canonical_url", self.canonical_link, attribute="href", document=True),
            Field("academic_year", self.academic_year),
            Field("season_text", self.season),
        ]
        return FirstRecord(self.course_table, tuple(fields))

    def extractor(self):
        """One parse for every kind of page: struct of entries, sections and course."""
        return page_extractor(entries=self.index_spec(), sections=self.program_spec(), course=self.course_spec())


DEFAULT_LAYOUT = SiteLayout()

STUDY_PROGRAM_COLUMNS = ["study_program_name", "study_program_duration", "study_program_url"]
CURRICULA_COLUMNS = STUDY_PROGRAM_COLUMNS + [
    "course_code", "course_name_mk", "course_url", "course_semester", "course_type"]
HEADER_COLUMNS = ["course_code", "course_name_mk", "course_url"]
COURSE_COLUMNS = ["course_code", "course_name_mk", "course_name_en", "course_url",
                  "course_professors", "course_prerequisites", "course_competence", "course_content"]
REJECT_COLUMNS = ["stage", "url", "reason"]


def _reject(df: DataFrame, stage: str, url, reason) -> DataFrame:
    return df.select(F.lit(stage).alias("stage"), F.col(url).alias("url") if isinstance(url, str) else url.alias("url"),
                     (F.lit(reason) if isinstance(reason, str) else reason).alias("reason"))


def enabled_seed_urls(seeds: DataFrame) -> DataFrame:
    """Distinct seed URLs of enabled seeds (a URL registered twice counts once)."""
    return url_set(seeds.where(F.col("enabled")), "seed_url")


def link(base_url, href):
    """The site's base URL followed directly by the href (never resolved)."""
    return F.concat(F.col(base_url), F.col(href))


EXTRA_FIELDS = ("page_name_mk", "page_code", "canonical_url", "academic_year", "season_text")


def course_details_from(parsed: DataFrame, spec_field: str = "parsed.course") -> DataFrame:
    """Typed course fields of parsed course pages (rows without the table dropped).

    Adds code_from_name (the repaired code when the English name starts with a code,
    else NULL) and replaces course_name_en by its repaired form.
    """
    c = F.col(spec_field)
    df = parsed.where(c.getField("found")).select(
        "url", "fetch_id", "site_id", "fetched_at",
        strip_text(c.getField("name_en")).alias("name_en_raw"),
        strip_text(c.getField("professors")).alias("course_professors"),
        strip_text(c.getField("prerequisites")).alias("course_prerequisites"),
        strip_text(c.getField("competence")).alias("course_competence"),
        strip_text(c.getField("content")).alias("course_content"),
        *[c.getField(n).alias(n) for n in EXTRA_FIELDS],
    )
    code, name = repair_code(F.lit(None).cast("string"), F.col("name_en_raw"))
    return df.withColumns({"code_from_name": code, "course_name_en": name}).drop("name_en_raw")


def entries_from_parsed(parsed: DataFrame) -> DataFrame:
    """Flatten parsed index pages: seed_url, site_id, entry_pos, name, duration_text, href."""
    return parsed.select(F.col("url").alias("seed_url"), "site_id",
                         F.inline(F.col("parsed.entries"))).select(
        "seed_url", "site_id", F.col("pos").alias("entry_pos"),
        strip_text("name").alias("name"), strip_text("duration_text").alias("duration_text"), "href")


def classify_entries(entries: DataFrame, sites: DataFrame, layout: SiteLayout = None,
                     keep: tuple = ()) -> DataFrame:
    """Typed program columns of index entries plus the language test (``keep`` names
    extra columns of ``entries`` to carry along)."""
    layout = layout or DEFAULT_LAYOUT
    e = entries.join(sites.select("site_id", "base_url"), "site_id", "left")
    return e.select(
        "seed_url", "site_id", "entry_pos", *keep,
        F.col("name").alias("study_program_name"),
        parse_int(F.col("duration_text")).alias("study_program_duration"),
        link("base_url", "href").alias("study_program_url"),
    ).withColumn("language_ok", F.coalesce(F.col("study_program_url").endswith(layout.language_suffix),
                                           F.lit(False)))


def kept_programs(classified: DataFrame) -> DataFrame:
    """Entries kept for the study_programs table: right language, name and valid duration."""
    return classified.where(F.col("language_ok") & F.col("study_program_name").isNotNull()
                            & F.col("study_program_duration").isNotNull())


def section_rows_from_parsed(parsed: DataFrame) -> DataFrame:
    """Two-level unnest of parsed program pages: one row per tr of each section."""
    sections = parsed.select(F.col("url").alias("program_url"), "site_id", "fetch_id", "fetched_at",
                             F.inline(F.col("parsed.sections")))
    return sections.select(
        "program_url", "site_id", "fetch_id", "fetched_at", F.col("kind").alias("section_kind"), "section_pos",
        strip_text("heading").alias("heading"), F.inline("rows"))


def course_rows_from_sections(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Course rows (a first cell and a link directly in the second), typed and repaired.

    The semester is the row's own third cell; a mandatory row without one takes the
    section heading.  course_semester is NULL when that text is not an integer.
    """
    rows = rows.where(F.col("code").isNotNull() & F.col("link_text").isNotNull())
    rows = rows.join(sites.select("site_id", "base_url"), "site_id", "left")
    semester_text = F.when(F.col("section_kind") == "MANDATORY",
                           F.coalesce(F.col("semester_text"), F.col("heading"))
                           ).otherwise(F.col("semester_text"))
    base = rows.select(
        "program_url", "site_id", "fetch_id", "fetched_at", "section_kind", "section_pos", "row_pos",
        strip_text("code").alias("cell_code"), strip_text("link_text").alias("name_before"),
        link("base_url", "link_href").alias("course_url"),
        parse_int(strip_text(semester_text)).alias("course_semester"),
    )
    code, name = repair_code("cell_code", "name_before")
    return base.withColumns({"course_code": code, "course_name_mk": name})


def join_programs_and_rows(programs: DataFrame, course_rows: DataFrame) -> DataFrame:
    """Copy each program row onto every valid course row of its page (curricula with lineage)."""
    programs = programs.select("seed_url", F.col("site_id").alias("index_site_id"), *STUDY_PROGRAM_COLUMNS)
    rows = course_rows.where(F.col("course_semester").isNotNull() & F.col("course_url").isNotNull())
    joined = programs.join(rows, programs.study_program_url == rows.program_url)
    return joined.select("seed_url", "index_site_id", F.col("site_id").alias("page_site_id"),
                         "section_kind", "section_pos", "row_pos",
                         *STUDY_PROGRAM_COLUMNS, *HEADER_COLUMNS, "course_semester",
                         F.col("section_kind").alias("course_type"))


class CatalogRun:
    """One catalog run over a fetch log, seeds and site registry; each result is built once."""

    def __init__(self, pages: DataFrame, seeds: DataFrame, sites: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT):
        self.pages = pages.select("fetch_id", "url", "site_id", "fetched_at", "status", "html")
        self.seeds = seeds
        self.sites = sites.select("site_id", "base_url")
        self.layout = layout
        self.one_fetch_per_url = False
        self._memo = {}

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # --- parsed pages -----------------------------------------------------------
    def fetches(self) -> DataFrame:
        """Every distinct fetch, parsed for all page kinds; the only step that reads page bodies."""
        return self._once("fetches", lambda: stored(parsed_fetches(self.pages, self.layout.extractor()), "fetches"))

    def as_of(self, moment) -> CatalogRun:
        """The run as it would have been at ``moment``: over the fetches before it that none before it replaced."""
        def build():
            in_order = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
            # Pages parsed for this alone are stored with their intervals, not twice.
            fetches = self._memo["fetches"] if "fetches" in self._memo else parsed_fetches(self.pages, self.layout.extractor())
            return stored(fetches.withColumn("replaced_at", F.lead("fetched_at").over(in_order)), "fetch-intervals")
        past = CatalogRun(self.pages, self.seeds, self.sites, self.layout)
        held = (F.col("fetched_at") < moment) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= moment))
        past._memo["fetches"] = self._once("intervals", build).where(held).drop("replaced_at")
        past.one_fetch_per_url = True
        return past

    def current(self) -> DataFrame:
        """url, fetch_id, site_id, fetched_at, status, usable of every URL's current page.

        Pages that are not parsed yet need not be for this.
        """
        return self._once("current", lambda: current_pages(self._memo.get("fetches", self.pages), with_fetches=False))

    def parsed_pages(self, urls: DataFrame | None = None) -> DataFrame:
        """The current usable pages (of ``urls`` when given), parsed."""
        fetches = self.fetches() if urls is None else self.fetches().join(urls, "url", "left_semi")
        return fetches.where("usable") if self.one_fetch_per_url else current_fetches(fetches)

    # --- seeds and index pages ------------------------------------------------
    def seed_urls(self) -> DataFrame:
        return self._once("seed_urls", lambda: enabled_seed_urls(self.seeds))

    def seed_pages(self) -> DataFrame:
        """seed_url, fetch_id, fetched_at, status, usable for every enabled seed URL."""
        return self._once("seed_pages", lambda: self.seed_urls().join(self.current(), "url", "left").select(
            F.col("url").alias("seed_url"), "fetch_id", "fetched_at", "status", "site_id",
            F.coalesce(F.col("usable"), F.lit(False)).alias("usable")))

    def index_entries(self) -> DataFrame:
        """Every entry of every usable current seed page, before any filter.

        seed_url, site_id (of the index page), entry_pos, name, duration_text (both
        stripped text, NULL when missing) and href (as written).
        """
        return self._once("index_entries", lambda: entries_from_parsed(self.parsed_pages(self.seed_urls())))

    def _entries_classified(self) -> DataFrame:
        def build():
            # Small (one row per index entry) and read by programs, rejects and reports.
            return materialize(classify_entries(self.index_entries(), self.sites, self.layout))
        return self._once("entries_classified", build)

    def study_programs_full(self) -> DataFrame:
        """Kept programs with lineage: seed_url and site_id of the index page."""
        def build():
            return kept_programs(self._entries_classified())
        return self._once("study_programs_full", build)

    def study_programs(self) -> DataFrame:
        return self.study_programs_full().select(*STUDY_PROGRAM_COLUMNS)

    def study_program_rejects(self) -> DataFrame:
        seeds = _reject(self.seed_pages().where(~F.col("usable")), "study_programs", "seed_url",
                        F.when(F.col("status").isNull() & F.col("fetch_id").isNull(), "index page missing")
                        .when(F.col("status").isNull(), "index page fetch failed")
                        .when(F.col("status") == 200, "index page without body")
                        .otherwise(F.concat(F.lit("index page status "), F.col("status").cast("string"))))
        bad = self._entries_classified().where(
            F.col("language_ok") & (F.col("study_program_name").isNull() | F.col("study_program_duration").isNull()))
        entries = _reject(bad, "study_programs", "study_program_url",
                          F.when(F.col("study_program_name").isNull(), "entry without name")
                          .otherwise("entry without valid duration"))
        return seeds.unionByName(entries)

    # --- program pages ----------------------------------------------------------
    def program_urls(self) -> DataFrame:
        return self._once("program_urls", lambda: url_set(self.study_programs_full(), "study_program_url"))

    def program_rows(self) -> DataFrame:
        """Every tr of every section of every usable current program page (parsed once per URL).

        program_url, site_id (of the program page), section_kind, section_pos, heading,
        row_pos, cells, and the row's raw cells: code, link_text, link_href, semester_text.
        """
        return self._once("program_rows", lambda: section_rows_from_parsed(self.parsed_pages(self.program_urls())))

    def course_rows(self) -> DataFrame:
        """Course rows of program pages, one per row (not per program listing).

        program_url, site_id, section_kind, section_pos, row_pos, cell_code, name_before,
        course_code, course_name_mk (repaired), course_url, course_semester (NULL if invalid).
        """
        def build():
            return materialize(course_rows_from_sections(self.program_rows(), self.sites))
        return self._once("course_rows", build)

    def curricula_full(self) -> DataFrame:
        """Curricula rows with lineage (seed_url, index site_id, program page site_id)."""
        def build():
            return join_programs_and_rows(self.study_programs_full(), self.course_rows())
        return self._once("curricula_full", build)

    def curricula(self) -> DataFrame:
        return self.curricula_full().select(*CURRICULA_COLUMNS)

    def program_pages(self) -> DataFrame:
        """study_program_url, fetch_id, status, usable of each program URL's current page."""
        return self._once("program_pages", lambda: self.current().join(self.program_urls(), "url", "left_semi").select(
            F.col("url").alias("study_program_url"), "fetch_id", "status", "usable"))

    def curricula_rejects(self) -> DataFrame:
        programs = self.study_programs_full()
        usable = self.program_pages().where("usable").select("study_program_url")
        missing = programs.join(usable, "study_program_url", "left_anti")
        page_rejects = _reject(missing, "curricula", "study_program_url", "program page missing or not usable")
        # A link without href leads to no course, so its row is no reject.
        bad_rows = self.course_rows().where(F.col("course_semester").isNull() & F.col("course_url").isNotNull())
        bad = programs.select("study_program_url").join(
            bad_rows, programs.study_program_url == bad_rows.program_url)
        row_rejects = _reject(bad, "curricula", "study_program_url",
                              "missing or invalid semester")
        return page_rejects.unionByName(row_rejects)

    # --- course pages -------------------------------------------------------------
    def course_headers(self) -> DataFrame:
        return self.curricula_full().select("study_program_url", *HEADER_COLUMNS)

    def distinct_headers(self) -> DataFrame:
        return self._once("distinct_headers",
                          lambda: materialize(self.curricula_full().select(*HEADER_COLUMNS).distinct()))

    def course_details(self) -> DataFrame:
        """Details of every current usable course page."""
        return self._once("course_details", lambda: course_details_from(self.parsed_pages()))

    def _courses_joined(self) -> DataFrame:
        def build():
            headers = self.distinct_headers()
            details = self.course_details().drop(*EXTRA_FIELDS)
            # Both the courses table and its rejects read this.
            return stored(headers.join(details, headers.course_url == details.url, "left"), "courses")
        return self._once("courses_joined", build)

    def courses(self) -> DataFrame:
        j = self._courses_joined().where(
            F.col("url").isNotNull() & F.col("course_name_en").isNotNull()
            & F.col("course_competence").isNotNull() & F.col("course_content").isNotNull())
        return j.select(
            F.coalesce(F.col("code_from_name"), F.col("course_code")).alias("course_code"),
            "course_name_mk", "course_name_en", "course_url", "course_professors",
            "course_prerequisites", "course_competence", "course_content")

    def course_rejects(self) -> DataFrame:
        j = self._courses_joined()
        bad = j.where(F.col("url").isNull() | F.col("course_name_en").isNull()
                      | F.col("course_competence").isNull() | F.col("course_content").isNull())
        return _reject(bad, "courses", "course_url",
                       F.when(F.col("url").isNull(), "course page missing, not usable or without the course table")
                       .when(F.col("course_name_en").isNull(), "course page without English name")
                       .when(F.col("course_competence").isNull(), "course page without competence")
                       .otherwise("course page without content"))

    def rejects(self) -> DataFrame:
        return self.study_program_rejects().unionByName(self.curricula_rejects()).unionByName(self.course_rejects())


def course_page_extras(details: DataFrame) -> DataFrame:
    """The course page's own name, code, canonical URL, year and season (no repair)."""
    return details.select(
        "url", strip_text("page_name_mk").alias("page_name_mk"), strip_text("page_code").alias("page_code"),
        "canonical_url", strip_text("academic_year").alias("academic_year"),
        season_from_text(strip_text("season_text")).alias("season"))


__all__ = ["CatalogRun", "SiteLayout", "DEFAULT_LAYOUT", "course_page_extras",
           "STUDY_PROGRAM_COLUMNS", "CURRICULA_COLUMNS", "COURSE_COLUMNS", "HEADER_COLUMNS", "REJECT_COLUMNS"]



def index_changes(run: CatalogRun) -> DataFrame:
    """Programs added to or removed from each seed's index page between usable fetches.

    The kept program URLs of every usable fetch of an enabled seed URL are compared with
    those of the seed's previous usable fetch (ordered by fetched_at, then fetch_id), and
    each fetch after the first gets one row with the counts.
    """
    parsed = run.fetches().where("usable").join(run.seed_urls(), "url", "left_semi")
    entries = parsed.select(F.col("url").alias("seed_url"), "site_id", "fetch_id",
                            F.inline(F.col("parsed.entries"))).select(
        "seed_url", "site_id", "fetch_id", F.col("pos").alias("entry_pos"),
        strip_text("name").alias("name"), strip_text("duration_text").alias("duration_text"), "href")
    members = kept_programs(classify_entries(entries, run.sites, run.layout, keep=("fetch_id",))).select(
        "seed_url", "fetch_id", "study_program_url").distinct()
    order = parsed.select(F.col("url").alias("seed_url"), "fetch_id", "fetched_at").withColumn(
        "previous_fetch_id", F.lag("fetch_id").over(Window.partitionBy("seed_url").orderBy("fetched_at", "fetch_id")))
    pairs = order.where(F.col("previous_fetch_id").isNotNull())
    now = members.join(pairs.select("seed_url", "fetch_id"), ["seed_url", "fetch_id"]).withColumn("now", F.lit(1))
    before = members.alias("m").join(
        pairs.select(F.col("seed_url").alias("s"), F.col("previous_fetch_id").alias("p"),
                     F.col("fetch_id").alias("next_fetch_id")),
        (F.col("m.seed_url") == F.col("s")) & (F.col("m.fetch_id") == F.col("p"))).select(
        F.col("m.seed_url").alias("seed_url"), F.col("next_fetch_id").alias("fetch_id"),
        F.col("m.study_program_url").alias("study_program_url")).withColumn("before", F.lit(1))
    both = now.join(before, ["seed_url", "fetch_id", "study_program_url"], "full")
    counts = both.groupBy("seed_url", "fetch_id").agg(
        F.count(F.when(F.col("before").isNull(), 1)).alias("programs_added"),
        F.count(F.when(F.col("now").isNull(), 1)).alias("programs_removed"),
        F.count(F.when(F.col("now").isNotNull(), 1)).alias("programs"))
    return pairs.join(counts, ["seed_url", "fetch_id"], "left").select(
        "seed_url", "fetch_id", "fetched_at", "previous_fetch_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("programs", "programs_added", "programs_removed")])


def program_page_changes(run: CatalogRun, log: CatalogRun) -> DataFrame:
    """Course rows that appeared on or disappeared from program pages between usable fetches.

    ``run`` names the program pages; ``log`` holds the fetches to compare, which may reach
    further back.  Each usable fetch of a page is compared with the one before it, and a
    course row held by only one of the two gives a row with the newer fetch.
    """
    columns = [*HEADER_COLUMNS, "course_semester", "course_type"]
    fetches = log.fetches().where("usable").join(run.program_urls(), "url", "left_semi")
    in_order = Window.partitionBy("program_url").orderBy("fetched_at", "fetch_id")
    order = fetches.select(F.col("url").alias("program_url"), "fetch_id", "fetched_at").select(
        "program_url", "fetch_id", F.struct("fetch_id", "fetched_at").alias("fetch"), F.row_number().over(in_order).alias("number"),
        F.lead(F.struct("fetch_id", "fetched_at")).over(in_order).alias("next_fetch"))
    rows = course_rows_from_sections(section_rows_from_parsed(fetches), log.sites).where(
        F.col("course_semester").isNotNull() & F.col("course_url").isNotNull())
    rows = rows.withColumn("course_type", F.col("section_kind")).select("program_url", "fetch_id", *columns).distinct()
    held = Window.partitionBy("program_url", *columns).orderBy("number")
    seen = rows.join(order, ["program_url", "fetch_id"]).select(
        "*", F.lag("number").over(held).alias("before"), F.lead("number").over(held).alias("after"))
    added = (F.col("number") > 1) & ~F.coalesce(F.col("before") == F.col("number") - 1, F.lit(False))
    removed = F.col("next_fetch").isNotNull() & ~F.coalesce(F.col("after") == F.col("number") + 1, F.lit(False))
    changes = F.array(F.when(added, F.struct(F.lit("added").alias("change"), F.col("fetch").alias("at"))),
                      F.when(removed, F.struct(F.lit("removed").alias("change"), F.col("next_fetch").alias("at"))))
    return seen.select(F.col("program_url").alias("study_program_url"), *columns, F.explode(changes).alias("c")).where(
        "c is not null").select("study_program_url", "c.at.fetch_id", "c.at.fetched_at", "c.change", *columns)


def site_page_kinds(pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per site and kind of page: fetches, and URLs whose current page is usable.

    The markup of a URL's latest usable fetch tells its kind; without one it is 'unknown'.
    """
    marks = {"course": layout.course_table, "mandatory": layout.mandatory_section, "elective": layout.elective_section,
             "entry": layout.entry, "news": "article"}
    extractor = page_extractor(**{name: FirstRecord(selector, ()) for name, selector in marks.items()})
    fetches = stored(parsed_fetches(pages, extractor), "page-kinds")
    has = {name: F.col(f"parsed.{name}.found") for name in marks}
    kind = (F.when(has["course"], "course")
            .when(has["mandatory"] | has["elective"], F.when(F.col("url").endswith("en"), "english_program").otherwise("program"))
            .when(has["entry"], "index").when(has["news"], "news").otherwise("other"))
    at = F.struct("fetched_at", "fetch_id")
    urls = fetches.withColumn("kind", kind).groupBy("url").agg(
        F.max_by("kind", F.when(F.col("usable"), at)).alias("kind"),
        F.max(F.struct("fetched_at", "fetch_id", "site_id", "usable")).alias("current"))
    per_site = fetches.groupBy("url", "site_id").agg(F.count("*").alias("fetches")).join(urls, "url")
    usable = F.col("current.usable") & (F.col("current.site_id") == F.col("site_id"))
    return per_site.groupBy("site_id", F.coalesce("kind", F.lit("unknown")).alias("kind")).agg(
        F.sum("fetches").alias("fetches"), F.count(F.when(usable, 1)).alias("usable_pages"))
