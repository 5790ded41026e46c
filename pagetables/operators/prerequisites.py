"""Which courses of a study program must be passed before which others.

A course page states its prerequisites as free text.  A course is required if one of its
names stands in that text, word for word.  Requirements of requirements count as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.operators.pages import materialize


def words(text: Column) -> Column:
    """Maximal runs of letters and decimal digits, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.lower)


def direct_requirements(curricula: DataFrame, courses: DataFrame) -> DataFrame:
    """Distinct (study_program_url, course_url, required_url): the text of the first names the second.

    Every place of a text meets only the names that begin with its word, within one program.
    """
    names = curricula.select("study_program_url", F.col("course_url").alias("required_url"), words(F.col("course_name_mk")).alias("name")).where(
        F.size("name") > 0).distinct()
    longest = names.agg(F.max(F.size("name"))).first()[0] or 1
    texts = courses.select("course_url", words(F.col("course_prerequisites")).alias("words")).where(F.size("words") > 0).distinct()
    starts = F.transform(F.sequence(F.lit(1), F.size("words")), lambda i: F.slice("words", i, F.lit(longest)))
    places = texts.select("course_url", F.explode(F.array_distinct(starts)).alias("from_here"))
    places = places.join(curricula.select("study_program_url", "course_url").distinct(), "course_url").withColumn("word", F.col("from_here")[0])
    found = places.join(names.withColumn("word", F.col("name")[0]), ["study_program_url", "word"])
    return found.where((F.col("course_url") != F.col("required_url")) & (F.slice("from_here", F.lit(1), F.size("name")) == F.col("name"))).select(
        "study_program_url", "course_url", "required_url").distinct()


def shortest_chains(links: DataFrame) -> DataFrame:
    """``links`` (study_program_url, course_url, required_url) closed over chains, with the fewest ``steps`` of each.

    Every round follows the chains found last by one more link, so there are as many rounds
    as the longest of the shortest chains has links.
    """
    links = materialize(links)
    more = links.select("study_program_url", F.col("course_url").alias("required_url"), F.col("required_url").alias("next_url"))
    rounds = [links.withColumn("steps", F.lit(1))]
    while not rounds[-1].isEmpty():
        longer = rounds[-1].join(more, ["study_program_url", "required_url"]).select("study_program_url", "course_url", F.col("next_url").alias("required_url")).distinct()
        known = reduce(DataFrame.union, rounds)
        rounds.append(materialize(longer.join(known, ["study_program_url", "course_url", "required_url"], "left_anti").withColumn("steps", F.lit(len(rounds) + 1))))
    return reduce(DataFrame.union, rounds)


def program_prerequisites(curricula: DataFrame, courses: DataFrame) -> DataFrame:
    """(study_program_url, course_url, required_url, steps, in_order) of every direct and indirect requirement.

    ``in_order`` tells whether the program has the required course in an earlier semester.  A
    course that its own requirements lead back to requires itself.
    """
    chains = shortest_chains(direct_requirements(curricula, courses))
    first = curricula.groupBy("study_program_url", "course_url").agg(F.min("course_semester").alias("semester"))
    required = first.select("study_program_url", F.col("course_url").alias("required_url"), F.col("semester").alias("required_semester"))
    found = chains.join(first, ["study_program_url", "course_url"]).join(required, ["study_program_url", "required_url"])
    return found.select("study_program_url", "course_url", "required_url", "steps", (F.col("required_semester") < F.col("semester")).alias("in_order"))
