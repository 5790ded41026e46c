"""The text of pages without the menus, labels and footers that their site repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.functions.extract import TextBlocks, page_extractor
from pagetables.functions.text import UNICODE_WHITESPACE, strip_text
from pagetables.operators.pages import parsed_current_pages, stored


def page_blocks(pages: DataFrame) -> DataFrame:
    """(url, site_id, blocks) of every usable current page: its texts between tags, white space normalised."""
    def clean(block: Column) -> Column:
        return strip_text(F.regexp_replace(block, f"[{UNICODE_WHITESPACE}]+", " "))

    parsed = parsed_current_pages(pages, page_extractor(blocks=TextBlocks()))
    return parsed.select("url", "site_id", F.filter(F.transform("parsed.blocks", clean), lambda b: b != "").alias("blocks"))


def boilerplate_blocks(blocks: DataFrame) -> DataFrame:
    """(site_id, block, pages) of the blocks on at least two and more than half of a site's pages."""
    sites = blocks.groupBy(F.col("site_id").alias("of")).agg(F.count("*").alias("site_pages"))
    held = blocks.select("site_id", F.explode(F.array_distinct("blocks")).alias("block")).groupBy("site_id", "block").agg(F.count("*").alias("pages"))
    often = held.where("pages > 1").join(sites, F.col("site_id").eqNullSafe(F.col("of"))).where(2 * F.col("pages") > F.col("site_pages"))
    return often.select("site_id", "block", "pages")


def main_texts(blocks: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """(url, site_id, main_text, blocks, removed) of every page in ``blocks``.

    A site's boilerplate is one row here: it has at most twice as many blocks as the
    site's mean page, since each stands on more than half of them.
    """
    sites = boilerplate.groupBy(F.col("site_id").alias("of")).agg(F.collect_list("block").alias("repeated"))
    found = blocks.join(sites, F.col("site_id").eqNullSafe(F.col("of")), "left")
    own = F.filter("blocks", lambda b: ~F.array_contains("repeated", b))
    main = F.when(F.col("repeated").isNull(), F.col("blocks")).otherwise(own)
    return found.select("url", "site_id", F.array_join(main, "\n").alias("main_text"), F.size("blocks").cast("bigint").alias("blocks"),
                        (F.size("blocks") - F.size(main)).cast("bigint").alias("removed"))


def page_boilerplate(pages: DataFrame, path: str) -> DataFrame:
    """Main text of every usable current page; the boilerplate of each site is written to ``path``."""
    blocks = stored(page_blocks(pages), "page-blocks")
    boilerplate = boilerplate_blocks(blocks)
    boilerplate.write.parquet(path)
    return main_texts(blocks, blocks.sparkSession.read.schema(boilerplate.schema).parquet(path))
