"""Writing a catalog run: table creation, schema conformance, appends, load report.

Tables are Spark catalog tables (Parquet by default) created from declared schemas:
column order, types, comments, and required flags.  A Parquet table keeps no NOT
NULL constraint, so ``conform`` checks required columns itself before every append.

Every table carries a trailing ``load_id`` partition column naming the run that
wrote the rows.  A run writes its rows with a static partition overwrite of its own
``load_id`` partition: a first write is an append (other runs' rows are untouched,
so two runs double a table), and writing the same run again replaces rather than
repeats its rows.  With the commit log (``catalog_runs``) that makes a restarted run
exactly-once: tables already committed for the run id are skipped, and a table that
was being written when the run stopped is rewritten whole.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagetables.operators.catalog import CatalogRun

# name, type, required, comment — in stored order.
STUDY_PROGRAMS_SCHEMA = [
    ("study_program_name", "STRING", True, "Name of the study program"),
    ("study_program_duration", "INT", True, "Duration of the study program in years (2-4)"),
    ("study_program_url", "STRING", True, "URL of the study program page"),
]
CURRICULA_SCHEMA = STUDY_PROGRAMS_SCHEMA + [
    ("course_code", "STRING", True, "Course code, e.g. F23L3W004"),
    ("course_name_mk", "STRING", True, "Course name in Macedonian"),
    ("course_url", "STRING", True, "URL of the course page"),
    ("course_semester", "INT", True, "Semester in which the course is taken (1-8)"),
    ("course_type", "STRING", True, "MANDATORY or ELECTIVE"),
]
COURSES_SCHEMA = [
    ("course_code", "STRING", True, "Course code (unique per course)"),
    ("course_name_mk", "STRING", True, "Course name in Macedonian"),
    ("course_name_en", "STRING", True, "Course name in English"),
    ("course_url", "STRING", True, "URL of the course page"),
    ("course_professors", "STRING", False, "Comma-separated professors teaching the course"),
    ("course_prerequisites", "STRING", False, "Prerequisites of the course"),
    ("course_competence", "STRING", True, "Learning goals of the course"),
    ("course_content", "STRING", True, "Syllabus of the course"),
]
REJECTS_SCHEMA = [
    ("stage", "STRING", True, "Catalog stage that left the item out"),
    ("url", "STRING", False, "URL of the seed, program or course concerned"),
    ("reason", "STRING", True, "Why the item was left out"),
]
TABLES = {
    "study_programs": STUDY_PROGRAMS_SCHEMA,
    "curricula": CURRICULA_SCHEMA,
    "courses": COURSES_SCHEMA,
}
TABLE_ORDER = ["study_programs", "curricula", "courses"]
RUN_LOG = "catalog_runs"
REJECTS = "catalog_rejects"


def conform(df: DataFrame, schema, table: str) -> DataFrame:
    """Bind columns by name to the declared order and types; fail on a missing required value."""
    cols = []
    for name, typ, required, _ in schema:
        c = F.col(name).cast(typ.lower())
        if required:
            c = F.coalesce(c, F.raise_error(F.lit(f"{table}.{name} is required but NULL")).cast(typ.lower()))
        cols.append(c.alias(name))
    return df.select(*cols)


def _ddl(schema) -> str:
    parts = []
    for name, typ, required, comment in schema:
        flag = "required" if required else "optional"
        parts.append(f"{name} {typ} COMMENT '{comment} ({flag})'")
    return ", ".join(parts + ["load_id BIGINT COMMENT 'Run that appended the row'"])


@dataclass
class CatalogTables:
    """The namespace holding the three catalog tables, the rejects and the run log."""

    spark: SparkSession
    namespace: str
    location: str | None = None
    format: str = "parquet"
    names: dict | None = None  # logical table name -> stored name, for renamed tables

    def table(self, name: str) -> str:
        return f"{self.namespace}.{(self.names or {}).get(name, name)}"

    def ensure(self) -> None:
        """Create the namespace and the tables if missing (existing rows are kept)."""
        loc = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}{loc}")
        for name, schema in list(TABLES.items()) + [(REJECTS, REJECTS_SCHEMA)]:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(name)} ({_ddl(schema)}) "
                           f"USING {self.format} PARTITIONED BY (load_id)")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(RUN_LOG)} (run_id BIGINT, table_name STRING, "
                       f"rows_appended BIGINT, committed_at TIMESTAMP) USING {self.format}")

    def committed(self, run_id: int) -> dict:
        rows = (self.spark.table(self.table(RUN_LOG)).where(F.col("run_id") == run_id)
                .groupBy("table_name").agg(F.max("rows_appended").alias("n")).collect())
        return {r["table_name"]: r["n"] for r in rows}

    def write_run(self, df: DataFrame, name: str, run_id: int) -> int:
        """Write ``df`` as the rows of run ``run_id`` in table ``name``; return the row count.

        A static partition overwrite: only the run's own ``load_id`` partition is
        replaced, so a first write appends and a repeated write does not duplicate.
        """
        schema = TABLES.get(name, REJECTS_SCHEMA if name == REJECTS else None)
        obs = Observation(f"{name}_{run_id}_{uuid.uuid4().hex[:8]}")
        out = conform(df, schema, name).observe(obs, F.count(F.lit(1)).alias("rows"))
        view = f"pagetables_write_{uuid.uuid4().hex[:12]}"
        out.createOrReplaceTempView(view)
        try:
            cols = ", ".join(c[0] for c in schema)
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.table(name)} PARTITION (load_id = {int(run_id)}) "
                           f"SELECT {cols} FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)
        return int(obs.get["rows"])

    def log_commit(self, run_id: int, name: str, rows: int) -> None:
        self.spark.sql(f"INSERT INTO {self.table(RUN_LOG)} VALUES "
                       f"({int(run_id)}, '{name}', {int(rows)}, current_timestamp())")

    def rows_for_run(self, run_id: int) -> DataFrame:
        counts = [self.spark.table(self.table(n)).where(F.col("load_id") == run_id)
                  .agg(F.count(F.lit(1)).alias("rows_for_run")).select(F.lit(n).alias("table_name"), "rows_for_run")
                  for n in TABLE_ORDER]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out


class StopRun(RuntimeError):
    """Raised by the ``stop_after`` hook to end a run part-way (used to test restarts)."""


def new_run_id() -> int:
    return int(time.time() * 1_000_000) * 1000 + uuid.uuid4().int % 1000


def run_catalog_load(run: CatalogRun, tables: CatalogTables, run_id: int | None = None,
                     stop_after: str | None = None) -> DataFrame:
    """Create tables if missing, then append study_programs, curricula and courses.

    Rejects of the run are written once.  Tables the run already committed (a restart
    with the same ``run_id``) are skipped.  Returns (table_name, rows_appended).
    ``stop_after`` names a step after which to raise ``StopRun``.
    """
    spark = tables.spark
    run_id = new_run_id() if run_id is None else run_id
    tables.ensure()
    done = tables.committed(run_id)
    report = []
    builders = {"study_programs": run.study_programs, "curricula": run.curricula, "courses": run.courses}
    for name in TABLE_ORDER:
        if name in done:
            report.append((name, int(done[name])))
        else:
            n = tables.write_run(builders[name](), name, run_id)
            tables.log_commit(run_id, name, n)
            report.append((name, n))
        if stop_after == name:
            raise StopRun(name)
    if REJECTS not in done:
        n = tables.write_run(run.rejects(), REJECTS, run_id)
        tables.log_commit(run_id, REJECTS, n)
    return spark.createDataFrame(report, "table_name STRING, rows_appended BIGINT")


def load_table(run: CatalogRun, tables: CatalogTables, name: str) -> DataFrame:
    """Append one catalog table and the rejects of its stage; return the rows it appended."""
    run_id = new_run_id()
    tables.ensure()
    builders = {"study_programs": run.study_programs, "curricula": run.curricula, "courses": run.courses}
    n = tables.write_run(builders[name](), name, run_id)
    tables.log_commit(run_id, name, n)
    rejects = {"study_programs": run.study_program_rejects, "curricula": run.curricula_rejects, "courses": run.course_rejects}
    tables.log_commit(run_id, REJECTS, tables.write_run(rejects[name](), REJECTS, run_id))
    cols = [c[0] for c in TABLES[name]]
    return tables.spark.table(tables.table(name)).where(F.col("load_id") == run_id).select(*cols)
