"""Native text functions against Python's string rules and the repair table."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from pagetables.functions.text import parse_int, repair_code, season_from_text, strip_text, course_type_from_flag

REPAIR_CASES = [
    ("F23L1W001 A b", "F23L1W001", "A b"),
    ("F23L1W001", "F23L1W001", ""),
    ("F23L1W001  A", "F23L1W001", " A"),
    ("F23L1W0012x A", "F23L1W0012X", "A"),
    ("F23L1W001\u00a0ab cd", "F23L1W001\u00a0AB", "cd"),
    ("F23L1W١٢٣ A", "F23L1W١٢٣", "A"),
    ("F23L1W001 F23L2S002 A", "F23L1W001", "F23L2S002 A"),
    ("f23l1w001 A", "OLD", "f23l1w001 A"),
    ("F23L4W001 A", "OLD", "F23L4W001 A"),
    ("A F23L1W001", "OLD", "A F23L1W001"),
    ("", "OLD", ""),
]


def test_repair_table(spark):
    df = spark.createDataFrame([("OLD", n) for n, _, _ in REPAIR_CASES], "code string, name string")
    code, name = repair_code("code", "name")
    got = [(r[0], r[1]) for r in df.select(code, name).collect()]
    assert got == [(c, n) for _, c, n in REPAIR_CASES]


WS = st.sampled_from(list(" \t\n\r\x0b\x0c\x1c\x85\xa0\u1680\u2000\u200a\u2028\u202f\u3000"))
TEXT = st.lists(st.one_of(WS, st.sampled_from(list("a\u0416 1_\u200b"))), max_size=12).map("".join)


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(strip_text("v")).collect()] == [v.strip() for v in values]


def test_parse_int_accepts_ascii_digits_only(spark):
    values = ["4", "007", " 4", "+4", "-1", "1_0", "٤", "IV", "", None, "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(parse_int("v")).collect()] == [4, 7, None, None, None, None, None, None,
                                                                      None, None, None]


def test_enum_mappings(spark):
    df = spark.createDataFrame([("Зимски", True), ("Летен", False), (None, None)], "s string, f boolean")
    got = df.select(season_from_text("s"), course_type_from_flag(F.col("f"))).collect()
    assert [tuple(r) for r in got] == [("WINTER", "ELECTIVE"), ("SUMMER", "MANDATORY"), ("SUMMER", "MANDATORY")]
