"""Analyses of the catalog tables a run produces.

All take a ``CatalogRun`` (or its DataFrames) and are plain aggregations, joins and
windows.  A program belongs to the site of every index page that lists it, and a
curricula row to its program's sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetables.functions.text import COURSE_CODE_PREFIX, course_type_from_flag, strip_text
from pagetables.operators.catalog import CURRICULA_COLUMNS, CatalogRun

COURSE_DETAILS = ["course_name_en", "course_professors", "course_prerequisites", "course_competence", "course_content"]


def _sites_of_programs(run: CatalogRun) -> DataFrame:
    return run.study_programs_full().select("site_id", "study_program_url").distinct()


def _curricula_by_site(run: CatalogRun) -> DataFrame:
    """Curricula rows, one copy per site of the program (rows of one program listed
    twice by the same site stay as they are)."""
    cur = run.curricula_full()
    sites = _sites_of_programs(run)
    return cur.join(sites, "study_program_url")


def seed_status(run: CatalogRun) -> DataFrame:
    e = run._entries_classified().groupBy("seed_url").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("language_ok"), 1)).alias("language_ok"),
        F.count(F.when(F.col("language_ok") & F.col("study_program_name").isNotNull()
                       & F.col("study_program_duration").isNotNull(), 1)).alias("kept"))
    out = run.seed_pages().join(e, "seed_url", "left").select(
        "seed_url", "status", "usable",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("entries", "language_ok", "kept")])
    return out.withColumn("rejected", F.col("language_ok") - F.col("kept"))


def programs_per_site(run: CatalogRun) -> DataFrame:
    p = run.study_programs_full()
    per_program = p.groupBy("site_id", "study_program_url").agg(
        F.count(F.lit(1)).alias("n"), F.min("study_program_duration").alias("d_min"),
        F.max("study_program_duration").alias("d_max"))
    return per_program.groupBy("site_id").agg(
        F.sum("n").alias("listings"), F.count(F.lit(1)).alias("programs"),
        F.min("d_min").alias("min_duration"), F.max("d_max").alias("max_duration"),
        F.avg("d_min").alias("avg_duration"))


def program_course_counts(run: CatalogRun) -> DataFrame:
    c = run.curricula()
    mand = F.col("course_type") == "MANDATORY"
    out = c.groupBy("study_program_url").agg(
        F.count_distinct(F.when(mand, F.col("course_url"))).alias("mandatory"),
        F.count_distinct(F.when(~mand, F.col("course_url"))).alias("elective"),
        F.count_distinct(F.when(mand, F.col("course_semester"))).alias("semesters"))
    total = F.col("mandatory") + F.col("elective")
    return out.withColumn("elective_share",
                          F.when(total > 0, F.col("elective") / total).otherwise(F.lit(None)).cast("double"))


def semester_load(run: CatalogRun) -> DataFrame:
    c = run.curricula()
    mand = F.col("course_type") == "MANDATORY"
    return c.groupBy("study_program_url", "course_semester").agg(
        F.count_distinct(F.when(mand, F.col("course_url"))).alias("mandatory"),
        F.count_distinct(F.when(~mand, F.col("course_url"))).alias("elective"))


def course_reuse(run: CatalogRun) -> DataFrame:
    c = run.curricula()
    mand = F.col("course_type") == "MANDATORY"
    return c.groupBy("course_url").agg(
        F.count_distinct("study_program_url").alias("programs"),
        F.count_distinct(F.when(mand, F.col("study_program_url"))).alias("as_mandatory"),
        F.count_distinct(F.when(~mand, F.col("study_program_url"))).alias("as_elective"),
        F.count_distinct("course_code").alias("codes"),
        F.count_distinct("course_name_mk").alias("names"))


def top_shared_courses(run: CatalogRun, k: int = 10) -> DataFrame:
    """Per site, the k course pages listed by the most programs (ties by URL).

    The rank filter over a window lets Spark apply a per-partition group limit before
    the shuffle, so each site ships at most k candidates per task.
    """
    c = _curricula_by_site(run).select("site_id", "course_url", "study_program_url").distinct()
    counts = c.groupBy("site_id", "course_url").agg(F.count(F.lit(1)).alias("programs"))
    w = Window.partitionBy("site_id").orderBy(F.col("programs").desc(), F.col("course_url"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "site_id", F.col("rank").cast("int").alias("rank"), "course_url", "programs")


def code_collisions(run: CatalogRun) -> DataFrame:
    c = run.courses()
    out = c.groupBy("course_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("course_url").alias("urls"),
        F.count_distinct("course_name_mk").alias("names"),
        F.count_distinct(F.struct("course_url", "course_name_mk")).alias("pairs"))
    return out.where(F.col("pairs") > 1).drop("pairs")


def code_mismatch(run: CatalogRun) -> DataFrame:
    courses = run.courses().select("course_url", "course_name_mk", F.col("course_code").alias("courses_code")).distinct()
    cur = run.curricula().select("course_url", "course_name_mk",
                                 F.col("course_code").alias("curricula_code")).distinct()
    j = cur.join(courses, ["course_url", "course_name_mk"])
    return j.where(F.col("curricula_code") != F.col("courses_code")).select(
        "course_url", "course_name_mk", "curricula_code", "courses_code")


def orphan_course_pages(run: CatalogRun) -> DataFrame:
    cur = run.current().where(F.col("url").contains("/subject/") & F.col("usable"))
    listed = run.curricula_full().select(F.col("course_url").alias("url")).distinct()
    return cur.join(listed, "url", "left_anti").select("url", "site_id", "fetched_at")


def broken_course_links(run: CatalogRun) -> DataFrame:
    c = run.curricula_full().groupBy("course_url").agg(F.count_distinct("study_program_url").alias("programs"))
    pages = run.current()
    j = c.join(pages, c.course_url == pages.url, "left")
    return j.where(~F.coalesce(F.col("usable"), F.lit(False))).select(
        "course_url", "status", F.col("url").isNotNull().alias("fetched"), "programs")


def duplicate_programs(run: CatalogRun) -> DataFrame:
    p = run.study_programs()
    out = p.groupBy("study_program_url").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("study_program_name").alias("names"),
        F.count_distinct("study_program_duration").alias("durations"))
    return out.where(F.col("listings") > 1)


def semester_conflicts(run: CatalogRun) -> DataFrame:
    c = run.curricula()
    out = c.groupBy("study_program_url", "course_url").agg(
        F.count_distinct("course_type", "course_semester").alias("placements"),
        F.count_distinct("course_type").alias("types"),
        F.min("course_semester").alias("min_semester"), F.max("course_semester").alias("max_semester"))
    return out.where(F.col("placements") > 1)


def semester_gaps(run: CatalogRun) -> DataFrame:
    """Programs whose mandatory courses leave a semester of 1..2*duration empty.

    Computed from the distinct mandatory semesters a program has, never by listing
    the expected semesters, so a nonsensical duration costs nothing: missing is
    2*duration minus the semesters present in range, and the first missing semester
    is one past the run of present semesters 1, 2, 3, ... (ranked with a window over
    the program's few distinct semesters).
    """
    c = run.curricula()
    key = ["study_program_url", "study_program_duration"]
    programs = c.select(*key).distinct()
    mand = c.where(F.col("course_type") == "MANDATORY").select(*key, "course_semester").distinct()
    in_range = F.col("course_semester").between(1, 2 * F.col("study_program_duration"))
    present = mand.where(in_range).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*key).orderBy("course_semester")))
    stats = present.groupBy(*key).agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("course_semester") == F.col("rank"), 1)).alias("prefix"))
    extra = mand.where(~in_range).groupBy(*key).agg(F.count(F.lit(1)).alias("extra"))
    out = programs.join(stats, key, "left").join(extra, key, "left").select(
        *key,
        (2 * F.col("study_program_duration").cast("bigint") - F.coalesce(F.col("present"), F.lit(0))).alias("missing"),
        (F.coalesce(F.col("prefix"), F.lit(0)) + 1).alias("first_missing"),
        F.coalesce(F.col("extra"), F.lit(0)).alias("extra"))
    return out.where(F.col("missing") > 0).select(
        *key, F.col("missing").cast("int").alias("missing"), F.col("first_missing").cast("int").alias("first_missing"),
        F.col("extra").cast("int").alias("extra"))


def site_catalog_summary(run: CatalogRun) -> DataFrame:
    seeds = run.seeds.where(F.col("enabled")).select("site_id", "seed_url").distinct()
    status = run.seed_pages().select("seed_url", "usable")
    s = seeds.join(status, "seed_url", "left").groupBy("site_id").agg(
        F.count_distinct("seed_url").alias("seeds"),
        F.count_distinct(F.when(F.col("usable"), F.col("seed_url"))).alias("usable_seeds"))
    p = run.study_programs_full().groupBy("site_id").agg(F.count_distinct("study_program_url").alias("programs"))
    c = _curricula_by_site(run).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("curricula_rows"), F.count_distinct("course_url").alias("courses"))
    out = run.sites.select("site_id").join(s, "site_id", "left").join(p, "site_id", "left").join(c, "site_id", "left")
    return out.select("site_id", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x)
                                   for x in ("seeds", "usable_seeds", "programs", "curricula_rows", "courses")])


def professor_load(run: CatalogRun) -> DataFrame:
    parts = F.transform(F.split(F.col("course_professors"), ",", -1), lambda p: strip_text(p))
    names = F.array_distinct(F.filter(parts, lambda p: p != F.lit("")))
    rows = run.courses().select("course_url", F.explode(names).alias("professor"))
    return rows.groupBy("professor").agg(
        F.count_distinct("course_url").alias("courses"), F.count(F.lit(1)).alias("rows"))


def domain_checks(run: CatalogRun) -> DataFrame:
    c = run.curricula()
    code_ok = F.coalesce(F.col("course_code").rlike(COURSE_CODE_PREFIX), F.lit(False))
    duration_ok = F.coalesce(F.col("study_program_duration").between(2, 4), F.lit(False))
    semester_ok = F.coalesce(F.col("course_semester").between(1, 8), F.lit(False))
    type_ok = F.coalesce(F.col("course_type").isin("MANDATORY", "ELECTIVE"), F.lit(False))
    return c.select("study_program_url", "course_url", "course_code", code_ok.alias("code_ok"),
                    duration_ok.alias("duration_ok"), semester_ok.alias("semester_ok"), type_ok.alias("type_ok"),
                    (code_ok & duration_ok & semester_ok & type_ok).alias("valid"))


def code_repairs(run: CatalogRun) -> DataFrame:
    """Course rows whose code was taken from the front of the link text."""
    r = run.course_rows().where(F.coalesce(F.col("name_before").rlike(COURSE_CODE_PREFIX), F.lit(False)))
    return r.select(F.col("program_url").alias("study_program_url"), "course_url", "cell_code",
                    "name_before", "course_code", "course_name_mk")


def course_types_from_flags(run: CatalogRun) -> DataFrame:
    """Course type of each program-page course row derived from an elective flag.

    The flag is true for rows in elective sections, false in mandatory ones.
    """
    r = run.course_rows()
    flag = F.col("section_kind") == "ELECTIVE"
    return r.select(F.col("program_url").alias("study_program_url"), "course_url", flag.alias("elective_flag"),
                    course_type_from_flag(flag).alias("course_type"))


def approx_distinct_headers(run: CatalogRun, lg_nom_entries: int = 14) -> DataFrame:
    """Per site: exact curricula row count and a theta-sketch estimate of distinct headers."""
    c = _curricula_by_site(run)
    key = F.to_json(F.array("course_code", "course_name_mk", "course_url"))
    return c.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg(key, lg_nom_entries)).cast("double").alias("header_estimate"))


def program_overlap(run: CatalogRun, threshold: float = 0.5) -> DataFrame:
    """Pairs of programs of one site whose course sets have Jaccard similarity >= threshold.

    Exact set-similarity join with prefix filtering: courses are ordered rarest first;
    two sets with similarity >= t share a course among the first |s| - ceil(t*|s|) + 1
    courses of each, so candidate pairs come only from those prefix courses (rare by
    construction), pruned further by the size bound t*|a| <= |b| <= |a|/t.  Candidates
    are then verified by an exact overlap count.
    """
    sets = run.curricula_full().select("study_program_url", "course_url").distinct()
    freq = sets.groupBy("course_url").agg(F.count(F.lit(1)).alias("df"))
    ranked = sets.join(freq, "course_url")
    w = Window.partitionBy("study_program_url").orderBy("df", "course_url")
    ranked = ranked.withColumn("k", F.row_number().over(w)).withColumn(
        "size", F.count(F.lit(1)).over(Window.partitionBy("study_program_url")))
    prefix_len = F.col("size") - F.ceil(F.lit(threshold) * F.col("size")) + 1
    prefix = ranked.where(F.col("k") <= prefix_len).select("study_program_url", "course_url", "size")
    a, b = prefix.alias("a"), prefix.alias("b")
    cand = a.join(b, (F.col("a.course_url") == F.col("b.course_url"))
                  & (F.col("a.study_program_url") < F.col("b.study_program_url"))
                  & (F.col("b.size") >= F.lit(threshold) * F.col("a.size"))
                  & (F.col("a.size") >= F.lit(threshold) * F.col("b.size"))).select(
        F.col("a.study_program_url").alias("program_a"), F.col("b.study_program_url").alias("program_b"),
        F.col("a.size").alias("size_a"), F.col("b.size").alias("size_b")).distinct()
    sa = sets.select(F.col("study_program_url").alias("program_a"), "course_url")
    sb = sets.select(F.col("study_program_url").alias("program_b"), "course_url")
    shared = (cand.join(sa, "program_a").join(sb, ["program_b", "course_url"])
              .groupBy("program_a", "program_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared")))
    jac = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    pairs = shared.withColumn("jaccard", jac.cast("double")).where(F.col("jaccard") >= threshold)
    site = _sites_of_programs(run)
    sa_site = site.select(F.col("study_program_url").alias("program_a"), "site_id")
    sb_site = site.select(F.col("study_program_url").alias("program_b"), "site_id")
    common = pairs.join(sa_site, "program_a").join(sb_site, ["program_b", "site_id"])
    return common.groupBy("program_a", "program_b", "shared", "jaccard").agg(
        F.min("site_id").alias("site_id")).select("site_id", "program_a", "program_b", "shared", "jaccard")


def study_guide(run: CatalogRun) -> DataFrame:
    """Every distinct curricula row with the details of its course page, if the courses table has it."""
    details = run.courses().select("course_url", *COURSE_DETAILS, F.lit(True).alias("has_details")).distinct()
    return run.curricula().distinct().join(details, "course_url", "left").select(
        *CURRICULA_COLUMNS, *COURSE_DETAILS, F.coalesce("has_details", F.lit(False)).alias("has_details"))
