"""Operators over the append-only course table and its loads.

Every append of the course table is a load (``load_id``, ``loaded_at``).  Loads can
be re-runs that repeat an earlier load, and rows can repeat inside a load.  Rows are
compared on the eight course columns with NULLs equal, which is what grouping on
those columns does in Spark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetables.functions.text import COURSE_CODE_PREFIX, has_edge_whitespace, is_blank

COURSE_COLUMNS = ["course_code", "course_name_mk", "course_name_en", "course_url",
                  "course_professors", "course_prerequisites", "course_competence", "course_content"]
STATE_COLUMNS = ["course_url", "course_code", "course_name_mk", "course_name_en", "course_professors",
                 "course_prerequisites", "course_competence", "course_content"]
VERSION_COLUMNS = ["course_name_en", "course_professors", "course_prerequisites",
                   "course_competence", "course_content"]
HEADER_KEY = ["course_url", "course_code", "course_name_mk"]


def latest_course_state(history: DataFrame) -> DataFrame:
    """For each course URL, the distinct rows of its most recent load.

    The latest load per URL is found with a map-side-combined aggregate and joined
    back on (course_url, load_id); a URL holding a third of all rows is split by
    adaptive skew-join handling rather than landing in one window partition.
    """
    latest = history.groupBy("course_url").agg(F.max(F.struct("loaded_at", "load_id")).alias("m")).select(
        "course_url", F.col("m.load_id").alias("load_id"))
    rows = history.join(latest, ["course_url", "load_id"], "left_semi")
    return rows.select(*STATE_COLUMNS, "load_id", "loaded_at").distinct()


LATEST_COURSE_STATE_SQL = """
WITH latest AS (
  SELECT course_url, arg_max(load_id, (loaded_at, load_id)) AS load_id FROM course_history GROUP BY course_url)
SELECT DISTINCT h.course_url, course_code, course_name_mk, course_name_en, course_professors,
       course_prerequisites, course_competence, course_content, h.load_id, loaded_at
FROM course_history h JOIN latest l ON h.course_url = l.course_url AND h.load_id = l.load_id
"""


def history_versions(history: DataFrame) -> DataFrame:
    """Each distinct course row once, with first/last load time, loads and copies."""
    return history.groupBy(*COURSE_COLUMNS).agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        F.count_distinct("load_id").alias("loads"), F.count(F.lit(1)).alias("copies"))


HISTORY_VERSIONS_SQL = """
SELECT course_code, course_name_mk, course_name_en, course_url, course_professors, course_prerequisites,
       course_competence, course_content, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT load_id) AS loads, count(*) AS copies
FROM course_history
GROUP BY course_code, course_name_mk, course_name_en, course_url, course_professors, course_prerequisites,
         course_competence, course_content
"""


def _row_digests(cols):
    """Two numbers of 60 bits each from the SHA-256 of the columns, NULLs told apart from texts."""
    digest = F.sha2(F.to_json(F.struct(*cols)), 256)
    return [F.conv(F.substring(digest, at, 15), 16, 10).cast("decimal(38,0)") for at in (1, 16)]


def rerun_loads(history: DataFrame) -> DataFrame:
    """Loads whose bag of rows equals an earlier load's, with the earliest such load.

    Each load gets an order-independent fingerprint: its row count, its number of
    distinct rows and two sums of digests of (row, multiplicity).  Loads with equal
    fingerprints hold equal bags; a false match needs both 60-bit sums to collide.  No pairs of loads are formed: each load is matched to the first
    load of its fingerprint group by a window over the (small) per-load table.
    """
    counted = history.groupBy("load_id", *COURSE_COLUMNS).agg(F.count(F.lit(1)).alias("mult"))
    h1, h2 = _row_digests(COURSE_COLUMNS + ["mult"])
    loads = counted.groupBy("load_id").agg(
        F.sum("mult").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(h1).alias("s1"), F.sum(h2).alias("s2"))
    times = history.groupBy("load_id").agg(F.max("loaded_at").alias("loaded_at"))
    loads = loads.join(times, "load_id")
    w = Window.partitionBy("rows", "distinct_rows", "s1", "s2").orderBy("loaded_at", "load_id")
    first = loads.withColumn("original_load_id", F.first("load_id").over(w))
    return first.where(F.col("original_load_id") != F.col("load_id")).select(
        "load_id", "loaded_at", "rows", "original_load_id")


def course_scd2(history: DataFrame) -> DataFrame:
    """Validity intervals of each distinct version of a course header across loads."""
    per_load = history.groupBy(*HEADER_KEY, "load_id").agg(
        F.max("loaded_at").alias("loaded_at"), F.max(F.struct(*VERSION_COLUMNS)).alias("v"))
    w = Window.partitionBy(*HEADER_KEY).orderBy("loaded_at", "load_id")
    marked = per_load.withColumn("prev", F.lag("v").over(w)).withColumn(
        "starts", F.when(F.col("prev").isNull() | ~F.col("prev").eqNullSafe(F.col("v")), 1).otherwise(0))
    marked = marked.withColumn("interval", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    intervals = marked.groupBy(*HEADER_KEY, "interval").agg(
        F.first("v").alias("v"), F.min("loaded_at").alias("valid_from"),
        F.count_distinct("load_id").alias("loads"))
    w2 = Window.partitionBy(*HEADER_KEY).orderBy("interval")
    intervals = intervals.withColumn("valid_to", F.lead("valid_from").over(w2))
    return intervals.select(*HEADER_KEY, *[F.col("v")[c].alias(c) for c in VERSION_COLUMNS],
                            "valid_from", "valid_to", "loads")


def history_conformance(history: DataFrame) -> DataFrame:
    """One row per (history row, broken rule): code, url, empty, untrimmed."""
    rules = [
        ("code", ~F.coalesce(F.col("course_code").rlike(COURSE_CODE_PREFIX), F.lit(False))),
        ("url", ~F.coalesce(F.col("course_url").startswith("https://"), F.lit(False))),
        ("empty", reduce(lambda a, b: a | b, [F.coalesce(is_blank(c), F.lit(False)) for c in
                                              ("course_name_mk", "course_name_en", "course_competence",
                                               "course_content")])),
        ("untrimmed", reduce(lambda a, b: a | b, [F.coalesce(has_edge_whitespace(c), F.lit(False))
                                                  for c in COURSE_COLUMNS])),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return history.select("load_id", "course_url", "course_code", F.explode(broken).alias("rule"))


def merge_courses(target: DataFrame, source: DataFrame) -> DataFrame:
    """Replace each course URL's rows wholesale by the source's; keep the rest.

    Returns the distinct merged rows with origin 'source' or 'target'.  Merging the
    result again with the same source gives the same rows.
    """
    src = source.select(*COURSE_COLUMNS).distinct()
    tgt = target.select(*COURSE_COLUMNS).distinct()
    kept = tgt.join(src.select("course_url").distinct(), "course_url", "left_anti")
    return (src.withColumn("origin", F.lit("source"))
            .unionByName(kept.select(*COURSE_COLUMNS).withColumn("origin", F.lit("target"))))


def diff_course_sets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each course URL by comparing its set of rows in old and new."""
    o = old.select(*COURSE_COLUMNS).distinct().withColumn("o", F.lit(1)).withColumn("n", F.lit(0))
    n = new.select(*COURSE_COLUMNS).distinct().withColumn("o", F.lit(0)).withColumn("n", F.lit(1))
    rows = o.unionByName(n).groupBy(*COURSE_COLUMNS).agg(F.max("o").alias("o"), F.max("n").alias("n"))
    per_url = rows.groupBy("course_url").agg(
        F.sum("o").cast("bigint").alias("old_rows"), F.sum("n").cast("bigint").alias("new_rows"),
        F.sum(F.col("o") * F.col("n")).alias("both"))
    change = (F.when(F.col("old_rows") == 0, "new").when(F.col("new_rows") == 0, "removed")
              .when((F.col("both") == F.col("old_rows")) & (F.col("both") == F.col("new_rows")), "unchanged")
              .otherwise("changed"))
    return per_url.select("course_url", change.alias("change"), "old_rows", "new_rows")


def load_changes(history: DataFrame) -> DataFrame:
    """Per load: course URLs added, removed, changed and unchanged against the previous load.

    Loads are ordered by (loaded_at, load_id).  Each URL's rows in a load are reduced
    to an order-independent fingerprint (count and two digest sums of its distinct rows),
    and each load is joined only with its predecessor, URL by URL.  Ordering the
    loads is a window over the per-load table (one row per load, not per row).
    """
    rows = history.select("load_id", *COURSE_COLUMNS).distinct()
    h1, h2 = _row_digests(COURSE_COLUMNS)
    sig = rows.groupBy("load_id", "course_url").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2"))
    loads = history.groupBy("load_id").agg(F.max("loaded_at").alias("loaded_at"))
    order = Window.orderBy("loaded_at", "load_id")
    loads = loads.withColumn("previous_load_id", F.lag("load_id").over(order))
    cur = sig.join(loads.select("load_id", "previous_load_id"), "load_id")
    prev = sig.join(loads.select(F.col("previous_load_id").alias("p"), F.col("load_id").alias("next_id")),
                    sig.load_id == F.col("p")).select(
        F.col("next_id").alias("load_id"), "course_url", F.col("n").alias("pn"), F.col("s1").alias("p1"),
        F.col("s2").alias("p2"))
    j = cur.join(prev, ["load_id", "course_url"], "full")
    state = (F.when(F.col("n").isNull(), "removed").when(F.col("pn").isNull(), "added")
             .when((F.col("n") == F.col("pn")) & (F.col("s1") == F.col("p1")) & (F.col("s2") == F.col("p2")),
                   "unchanged").otherwise("changed"))
    counts = j.withColumn("state", state).groupBy("load_id").agg(
        *[F.count(F.when(F.col("state") == s, 1)).alias(f"urls_{s}") for s in
          ("added", "removed", "changed", "unchanged")])
    out = loads.join(counts, "load_id", "left")
    first = F.col("previous_load_id").isNull()
    return out.select("load_id", "loaded_at", "previous_load_id",
                      *[F.when(first & (F.lit(s) != "added"), F.lit(0)).otherwise(
                          F.coalesce(F.col(f"urls_{s}"), F.lit(0))).cast("bigint").alias(f"urls_{s}")
                        for s in ("added", "removed", "changed", "unchanged")])
