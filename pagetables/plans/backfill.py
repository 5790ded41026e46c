"""Catalog runs for past dates, rebuilt from the fetch log.

Every fetch is its URL's current page from its own time until the next fetch.  These
intervals are computed once, over pages that are parsed once, and each past run takes the
fetches that were current at its time.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.operators.catalog import CatalogRun
from pagetables.plans.catalog_load import TABLE_ORDER, CatalogTables, run_catalog_load


def weekly_runs(pages: DataFrame) -> list[datetime]:
    """Every Monday, 00:00 UTC, after the first fetch, up to and including the first one after the last fetch."""
    span = pages.agg(*[F.unix_micros(f("fetched_at")) for f in (F.min, F.max)]).first()
    if span[0] is None:
        return []
    first, last = (datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=t) for t in span)
    monday = (first - timedelta(days=first.weekday())).replace(hour=0, minute=0, second=0, microsecond=0) + timedelta(weeks=1)
    runs = [monday]
    while runs[-1] <= last:
        runs.append(runs[-1] + timedelta(weeks=1))
    return runs


def run_backfill(run: CatalogRun, tables: CatalogTables, moments: list[datetime] | None = None) -> DataFrame:
    """Append the catalog as it was at each of ``moments`` (weekly by default) to ``tables``, in order.

    Returns (run_at, table_name, rows_appended, table_rows), where ``table_rows`` counts the rows
    of the table after the run.  A run's id is its time, so a backfill that stopped can be
    started again and writes only what is missing.
    """
    spark = tables.spark
    moments = weekly_runs(run.pages) if moments is None else moments
    tables.ensure()
    ids = {int(moment.timestamp()): moment for moment in moments}
    rows = {name: spark.table(tables.table(name)).where(~F.col("load_id").isin(list(ids))).count() for name in TABLE_ORDER}
    report = []
    for run_id, moment in ids.items():
        for name, appended in run_catalog_load(run.as_of(moment), tables, run_id).collect():
            rows[name] += appended
            report.append((moment, name, appended, rows[name]))
    return spark.createDataFrame(report, "run_at TIMESTAMP, table_name STRING, rows_appended BIGINT, table_rows BIGINT")
