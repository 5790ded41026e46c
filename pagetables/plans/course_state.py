"""The course table's current state, merged from fresh catalog runs in one commit.

The state lives in a catalog table whose data folder is replaced, never edited: a
merge writes the merged rows to a new folder and then points the table at it with
``ALTER TABLE ... SET LOCATION``, a single metadata change.  A merge that fails while
writing leaves the table on its old folder, unchanged; a merge that would change
nothing (the same source again) commits nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.operators.history import COURSE_COLUMNS, merge_courses
from pagetables.operators.pages import materialize


@dataclass
class CourseStateTable:
    spark: SparkSession
    name: str
    root: str

    def _new_folder(self) -> str:
        return f"{self.root.rstrip('/')}/state-{uuid.uuid4().hex[:12]}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, rows: DataFrame) -> None:
        """Create the table from initial rows (course columns and origin)."""
        folder = self._new_folder()
        rows.select(*COURSE_COLUMNS, "origin").write.parquet(folder)
        self.spark.sql(f"CREATE TABLE {self.name} USING parquet LOCATION '{folder}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def merge(self, source: DataFrame) -> bool:
        """Replace each source URL's rows wholesale; returns False when nothing changed."""
        current = self.read()
        merged = materialize(merge_courses(current.select(*COURSE_COLUMNS), source))
        new = merged.select(*COURSE_COLUMNS, "origin").distinct()
        old = current.select(*COURSE_COLUMNS, "origin").distinct()
        if new.exceptAll(old).isEmpty() and old.exceptAll(new).isEmpty():
            return False
        folder = self._new_folder()
        merged.write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.name)
        return True


def initial_state(latest: DataFrame) -> DataFrame:
    """Rows of the latest state, tagged as already in the table."""
    return latest.select(*COURSE_COLUMNS).distinct().withColumn("origin", F.lit("target"))
