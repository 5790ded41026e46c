"""Catalog tables: creation, appends bound by name, doubling, exactly-once restarts."""

import uuid

import pytest
from pyspark.sql import functions as F

from pagetables.operators.catalog import CatalogRun
from pagetables.plans.catalog_load import CatalogTables, StopRun, conform, load_table, STUDY_PROGRAMS_SCHEMA, run_catalog_load
from test_catalog_fixture import fixture_tables


@pytest.fixture(scope="module")
def run(spark):
    return CatalogRun(*fixture_tables(spark))


def tables(spark, tmp_path):
    return CatalogTables(spark, f"t_{uuid.uuid4().hex[:8]}", str(tmp_path / "warehouse"))


def counts(spark, t):
    return {n: spark.table(t.table(n)).count() for n in ("study_programs", "curricula", "courses")}


def test_load_report_and_second_run_doubles(spark, run, tmp_path):
    t = tables(spark, tmp_path)
    report = dict(tuple(r) for r in run_catalog_load(run, t).collect())
    expected = {"study_programs": run.study_programs().count(), "curricula": run.curricula().count(),
                "courses": run.courses().count()}
    assert report == expected
    assert counts(spark, t) == expected
    run_catalog_load(run, t)
    assert counts(spark, t) == {k: 2 * v for k, v in expected.items()}
    cols = [f.name for f in spark.table(t.table("curricula")).schema.fields]
    assert cols[:3] == ["study_program_name", "study_program_duration", "study_program_url"]
    assert spark.table(t.table("catalog_rejects")).count() == 2 * run.rejects().count()


@pytest.mark.parametrize("stop", ["study_programs", "curricula", "courses", "partial"])
def test_restart_finishes_without_losing_or_repeating_rows(spark, run, tmp_path, stop):
    t = tables(spark, tmp_path)
    run_catalog_load(run, t, run_id=7)                      # another run's rows must stay
    if stop == "partial":
        t.ensure()
        half = run.curricula().limit(3)                      # rows of run 8 written before a crash
        half.select(*[c for c, *_ in STUDY_PROGRAMS_SCHEMA]).count()
        t.write_run(run.curricula().limit(3), "curricula", 8)
    else:
        with pytest.raises(StopRun):
            run_catalog_load(run, t, run_id=8, stop_after=stop)
    run_catalog_load(run, t, run_id=8)
    got = {r.table_name: r.rows_for_run for r in t.rows_for_run(8).collect()}
    expected = {"study_programs": run.study_programs().count(), "curricula": run.curricula().count(),
                "courses": run.courses().count()}
    assert got == expected
    assert {r.table_name: r.rows_for_run for r in t.rows_for_run(7).collect()} == expected
    rejects = spark.table(t.table("catalog_rejects")).where(F.col("load_id") == 8).count()
    assert rejects == run.rejects().count()


def test_conform_refuses_missing_required_values(spark):
    df = spark.createDataFrame([("a", None, "u")], "study_program_name string, study_program_duration int, "
                                                   "study_program_url string")
    with pytest.raises(Exception, match="required"):
        conform(df, STUDY_PROGRAMS_SCHEMA, "study_programs").collect()


def test_table_names_are_configurable(spark, run, tmp_path):
    t = CatalogTables(spark, f"t_{uuid.uuid4().hex[:8]}", str(tmp_path / "w"),
                      names={"curricula": "curriculum", "courses": "course_catalog"})
    report = dict(tuple(r) for r in run_catalog_load(run, t).collect())
    assert spark.table(f"{t.namespace}.curriculum").count() == report["curricula"]
    assert spark.table(f"{t.namespace}.course_catalog").count() == report["courses"]


def test_loading_one_table_twice_doubles_it_and_its_rejects(spark, run, tmp_path):
    t = tables(spark, tmp_path)
    for _ in range(2):
        assert load_table(run, t, "curricula").count() == run.curricula().count()
    assert counts(spark, t) == {"study_programs": 0, "curricula": 2 * run.curricula().count(), "courses": 0}
    assert spark.table(t.table("catalog_rejects")).count() == 2 * run.curricula_rejects().count()
