"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a native column expression over the whole text, so the filter runs
inside the scan: no shuffle, no Python, no state.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is it that was for on with as be by at this from or an are not "
    "le la les de des du un une et est que qui dans pour sur pas au avec "
    "der die das und ist von zu mit den ein eine nicht auf im für sich auch "
    "el los las y en es por con para una del se no lo su al como más"
).split()


class Rule(NamedTuple):
    """A document passes if ``low <= measure <= high``; None leaves that side open."""

    measure: str
    low: float | None
    high: float | None


#: Applied to documents that pass the base rule.  Ratios are per word or per line.
RULES = (
    Rule("mean_word_chars", 2, 20),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.01, None),
    Rule("duplicate_line_share", None, 0.5),
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that occurs twice or more.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window pay for
    locating them.
    """
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(placed, lambda p: F.filter(p, lambda x, j: (
            F.coalesce(F.get(p, j + 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(p, F.when(j > 0, j - 1).otherwise(-1))["h"] == x["h"], F.lit(False)))))
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        steps = bind(starts, lambda s: F.transform(
            s, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(s, j + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = bind(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    found = bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0)))
    return F.when(F.size(words) > WINDOW, found).otherwise(F.lit(0)).cast("long")


def measures(text: Column) -> Column:
    """Struct of all measures of one text; a null text counts as empty."""
    def of(t: Column) -> Column:
        return bind(F.filter(F.split(t, f"[{SPACE}]+"), lambda w: w != ""), lambda words: bind(
            F.filter(F.split(t, "\n"), lambda line: line.rlike(f"[^{SPACE}]")), lambda lines: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                repeated_words(words).alias("n_repeat_words"),
                F.size(F.filter(words, lambda w: w.isin(STOP_WORDS + [w.capitalize() for w in STOP_WORDS])))
                .cast("long").alias("n_stop_words"))))

    return bind(F.coalesce(text, F.lit("")), of)


def verdict(m: Column, rules: tuple[Rule, ...] = RULES) -> tuple[Column, Column]:
    """(base rule failed, document kept) for a struct of measures."""
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    ratios = {
        "n_words": m["n_words"],
        "mean_word_chars": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "stop_word_share": m["n_stop_words"] / words,
        "duplicate_line_share": m["n_dup_lines"] / lines,
        "repeated_word_share": m["n_repeat_words"] / words,
    }
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    kept = ~failed
    for rule in rules:
        if rule.low is not None:
            kept = kept & (ratios[rule.measure] >= rule.low)
        if rule.high is not None:
            kept = kept & (ratios[rule.measure] <= rule.high)
    return failed, kept


def score_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    Null and empty texts have zero words and fail the base rule.  Columns other than
    doc_id and text are ignored; repeated rows each get their own, equal, result.
    """
    measured = docs.select("doc_id", measures(F.col("text")).alias("m"))
    failed, kept = verdict(F.col("m"), rules)
    return measured.select("doc_id", *[F.col(f"m.{c}").alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), kept.alias("kept"), F.col("m.n_lines").alias("n_lines"),
        F.col("m.n_stop_words").alias("n_stop_words"))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are."""
    return docs.where(bind(measures(F.col("text")), lambda m: verdict(m, rules)[1]))


def quality_rules_job(spark, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``."""
    return score_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
