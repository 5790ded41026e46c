"""Course-history jobs on small made-up load histories with known answers."""

import datetime as dt

from pyspark.sql import functions as F

from pagetables.operators.history import (course_scd2, diff_course_sets, history_conformance, merge_courses,
                                          rerun_loads)

COLS = ("load_id bigint, loaded_at timestamp, course_code string, course_name_mk string, course_name_en string, "
        "course_url string, course_professors string, course_prerequisites string, course_competence string, "
        "course_content string")


def t(day):
    return dt.datetime(2026, 3, day)


def row(load, day, url, en="E", prof=None, code="F23L1S001", mk="М", content="C"):
    return (load, t(day), code, mk, en, url, prof, "", "K", content)


def test_rerun_loads_compares_bags_with_multiplicity(spark):
    rows = [row(1, 1, "u1"), row(1, 1, "u2", prof=None),
            row(2, 2, "u2", prof=None), row(2, 2, "u1"),          # same bag as load 1
            row(3, 3, "u1"), row(3, 3, "u1"), row(3, 3, "u2"),   # u1 twice: different bag
            row(4, 4, "u1"), row(4, 4, "u2", prof="P"),          # NULL vs value differs
            row(5, 5, "u1"), row(5, 5, "u2")]                    # repeats load 1 again
    got = sorted(tuple(r) for r in rerun_loads(spark.createDataFrame(rows, COLS)).collect())
    assert got == [(2, t(2), 2, 1), (5, t(5), 2, 1)]


def test_scd2_intervals_reopen_when_a_version_returns(spark):
    rows = [row(1, 1, "u", en="A"), row(2, 2, "u", en="A"), row(3, 3, "u", en="B"),
            row(4, 4, "other"), row(5, 5, "u", en="A"),
            row(6, 6, "u", en="B"), row(6, 6, "u", en="C")]      # two versions in a load: greatest wins
    out = spark.createDataFrame(rows, COLS)
    got = sorted((r.course_name_en, r.valid_from, r.valid_to, r.loads)
                 for r in course_scd2(out).where("course_url = 'u'").collect())
    assert got == [("A", t(1), t(3), 2), ("A", t(5), t(6), 1), ("B", t(3), t(5), 1), ("C", t(6), None, 1)]


def test_conformance_rules(spark):
    rows = [row(1, 1, "https://a", code="F23L1S001"),
            row(1, 1, "http://b", code="X1", mk=" М"),
            (1, t(1), "F23L1S002", "", "E", "https://c", None, None, "K", "C")]
    got = sorted((r.course_url, r.rule) for r in history_conformance(spark.createDataFrame(rows, COLS)).collect())
    assert got == [("http://b", "code"), ("http://b", "untrimmed"), ("http://b", "url"), ("https://c", "empty")]


def test_merge_replaces_urls_wholesale_and_is_idempotent(spark):
    target = spark.createDataFrame([row(1, 1, "u1", en="old"), row(1, 1, "u1", en="old2"), row(1, 1, "u2")], COLS)
    source = spark.createDataFrame([row(9, 9, "u1", en="new"), row(9, 9, "u3")], COLS)
    once = merge_courses(target, source)
    got = sorted((r.course_url, r.course_name_en, r.origin) for r in once.collect())
    assert got == [("u1", "new", "source"), ("u2", "E", "target"), ("u3", "E", "source")]
    twice = merge_courses(once.drop("origin"), source)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_diff_classifies_urls(spark):
    old = spark.createDataFrame([row(1, 1, "same"), row(1, 1, "chg"), row(1, 1, "gone")], COLS)
    new = spark.createDataFrame([row(2, 2, "same"), row(2, 2, "chg", en="X"), row(2, 2, "fresh")], COLS)
    got = sorted(tuple(r) for r in diff_course_sets(old, new).collect())
    assert got == [("chg", "changed", 1, 1), ("fresh", "new", 0, 1), ("gone", "removed", 1, 0),
                   ("same", "unchanged", 1, 1)]


def test_course_state_merge_commits_once_and_is_a_no_op_when_repeated(spark, tmp_path):
    import uuid
    from pagetables.plans.course_state import CourseStateTable, initial_state
    state = CourseStateTable(spark, f"cs_{uuid.uuid4().hex[:8]}", str(tmp_path))
    state.create(initial_state(spark.createDataFrame([row(1, 1, "u1", en="old"), row(1, 1, "u2")], COLS)))
    source = spark.createDataFrame([row(9, 9, "u1", en="new"), row(9, 9, "u3")], COLS)
    assert state.merge(source) is True
    first = sorted(tuple(r) for r in state.read().collect())
    assert sorted((r[3], r[2], r[8]) for r in first) == [("u1", "new", "source"), ("u2", "E", "target"),
                                                          ("u3", "E", "source")]
    assert state.merge(source) is False
    assert sorted(tuple(r) for r in state.read().collect()) == first
    bad = spark.createDataFrame([row(9, 9, "u1", en="x")], COLS).withColumn(
        "course_name_en", F.raise_error(F.lit("boom")).cast("string"))
    try:
        state.merge(bad)
    except Exception:
        pass
    assert sorted(tuple(r) for r in state.read().collect()) == first


def test_load_changes_against_previous_load(spark):
    from pagetables.operators.history import load_changes
    rows = [row(1, 1, "a"), row(1, 1, "b"), row(1, 1, "c"),
            row(2, 2, "a"), row(2, 2, "b", en="B2"), row(2, 2, "d"), row(2, 2, "a"),
            row(3, 3, "a"), row(3, 3, "b", en="B2"), row(3, 3, "d")]
    got = sorted(tuple(r) for r in load_changes(spark.createDataFrame(rows, COLS)).collect())
    assert got == [(1, t(1), None, 3, 0, 0, 0), (2, t(2), 1, 1, 1, 1, 1), (3, t(3), 2, 0, 0, 0, 3)]
