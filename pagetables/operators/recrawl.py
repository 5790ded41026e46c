"""Which pages to fetch again, by how often each one changed before."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetables.functions.text import is_usable_page
from pagetables.operators.pages import stored

#: Every URL counts as if it had also been seen once changed and once unchanged after this many days.
PRIOR_DAYS = 30.0
HALVINGS = 60


def change_rate(changed: Column, changed_days: Column, unchanged_days: Column) -> Column:
    """The rate r (per day) under which a page's gaps are most likely.

    A gap of t days shows a change with probability 1 - exp(-r t).  ``changed`` holds
    (days, gaps) of the changed gaps, the other two the days of all changed and all
    unchanged ones.  The likelihood is greatest where the sum of t / (exp(r t) - 1) over
    changed gaps equals the days of the unchanged ones.  That lies between n / all days and n / unchanged days.
    """
    gaps = F.aggregate(changed, F.lit(0.0), lambda n, gap: n + gap["gaps"])

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        expected = F.aggregate(changed, F.lit(0.0), lambda total, gap: total + gap["gaps"] * gap["days"] / F.expm1(middle * gap["days"]))
        low = F.when(expected > unchanged_days, middle).otherwise(bounds["low"])
        return F.struct(low.alias("low"), F.when(expected > unchanged_days, bounds["high"]).otherwise(middle).alias("high"))

    start = F.struct((gaps / (changed_days + unchanged_days)).alias("low"), (gaps / unchanged_days).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda bounds: (bounds["low"] + bounds["high"]) / 2)


def first_share(rows: DataFrame, share: float, *order: Column) -> DataFrame:
    """``rows`` with a flag ``selected``: true for the first ``share`` of all rows, rounded up, in this order.

    Rows are dealt out by ranges of the order; the sizes of the ranges tell where the share ends.
    """
    dealt = stored(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranked")
    counts = dealt.groupBy("_part").agg(F.count("*").alias("_count"))  # one row for each partition
    before = F.coalesce(F.sum("_count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = ceil(dealt.count() * share - 1e-9)
    placed = dealt.withColumn("_place", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    placed = placed.join(F.broadcast(counts.select("_part", before.alias("_before"))), "_part")
    return placed.select(*rows.columns, (F.col("_before") + F.col("_place") <= wanted).alias("selected"))


def recrawl_schedule(pages: DataFrame, share: float = 0.1) -> DataFrame:
    """(url, changed_gaps, changes_per_day, change_chance, selected) of every URL in the fetch log ``pages``.

    Bodies are compared by a digest that the scan computes.  ``change_chance`` is the chance
    that the page has changed since its last usable fetch, at the time of the latest fetch of all.
    ``selected`` URLs are the ``share`` of all with the greatest chance.
    """
    digest = F.when(is_usable_page(), F.sha2("html", 256))
    fetches = pages.select("fetch_id", "url", "fetched_at", digest.alias("digest")).dropDuplicates(["fetch_id"])
    fetches = stored(fetches, "fetch-digests")
    latest = fetches.agg(F.max("fetched_at").alias("latest"))
    in_order = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    usable = fetches.where("digest is not null").select(
        "url", "fetched_at", ((F.unix_micros("fetched_at") - F.unix_micros(F.lag("fetched_at").over(in_order))) / 86_400_000_000).alias("days"),
        (F.col("digest") != F.lag("digest").over(in_order)).alias("changed"))
    # Equal gaps are counted together, so that an often fetched URL stays one short row.
    gaps = usable.groupBy("url", "days", "changed").agg(F.count("*").alias("gaps"), F.max("fetched_at").alias("last"))
    real = F.col("days") > 0
    histories = gaps.groupBy("url").agg(
        F.max("last").alias("last"), F.coalesce(F.sum(F.when(real & F.col("changed"), F.col("gaps"))), F.lit(0)).alias("changed_gaps"),
        F.collect_list(F.when(real & F.col("changed"), F.struct("days", F.col("gaps").cast("double").alias("gaps")))).alias("gaps"),
        *[F.coalesce(F.sum(F.when(real & c, F.col("days") * F.col("gaps"))), F.lit(0.0)).alias(name)
          for name, c in (("changed_days", F.col("changed")), ("unchanged_days", ~F.col("changed")))])
    every = fetches.select("url").distinct().join(histories, "url", "left").crossJoin(F.broadcast(latest))
    prior = F.struct(F.lit(PRIOR_DAYS).alias("days"), F.lit(1.0).alias("gaps"))
    known = F.sort_array(F.coalesce("gaps", F.array().cast("array<struct<days:double,gaps:double>>")))
    rate = change_rate(F.concat(F.array(prior), known), *[F.coalesce(c, F.lit(0.0)) + PRIOR_DAYS for c in ("changed_days", "unchanged_days")])
    rated = every.select("url", F.coalesce("changed_gaps", F.lit(0)).cast("bigint").alias("changed_gaps"), rate.alias("changes_per_day"),
                         ((F.unix_micros("latest") - F.unix_micros("last")) / 86_400_000_000).alias("age"))
    chance = F.coalesce(-F.expm1(-F.col("changes_per_day") * F.col("age")), F.lit(1.0))
    return first_share(rated.select("url", "changed_gaps", "changes_per_day", chance.alias("change_chance")), share, F.desc("change_chance"), F.asc("url"))
