"""Licence of every file: TF-IDF cosine of its text to licence statements, notices and texts, else the nearest directory's.

Everything is a column expression or a join.  Lines are compared with single statements: only
those are scored that have a word which a match cannot do without, and not too many words
that no statement has.  Standard headers and whole licence texts are compared with the
blocks of a file that begin as they do.  Equal passages are scored once, and directories are
resolved once each, so neither common notices nor large folders weigh on the joins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cache
from importlib.resources import files as package_files
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual statements of common licences, by SPDX identifier.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights under CC0 1.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
)
RESERVED = "LicenseRef-all-rights-reserved"
#: Names the owner, not the licence, so it is left out where terms follow on the same line.
OWNER = r"(?i)(?:copyright|©|\(c\))[^\n]*?(?=all rights reserved|licensed under|released under)"

#: Words that begin the body of each text in ``license_texts``, below titles and copyright lines.
TEXT_OPENINGS = {
    "Apache-2.0": "terms and conditions for use reproduction and distribution",
    "BSD-2-Clause": "redistribution and use in source and binary forms",
    "BSD-3-Clause": "redistribution and use in source and binary forms",
    "CC-BY-SA-4.0": "by exercising the licensed rights",
    "CC0-1.0": "the laws of most jurisdictions throughout the world",
    "GPL-2.0": "the licenses for most software are designed to take away",
    "GPL-3.0": "the gnu general public license is a free copyleft license",
    "ISC": "permission to use copy modify and",
    "LGPL-2.0": "the licenses for most software are designed to take away",
    "LGPL-2.1": "the licenses for most software are designed to take away",
    "LGPL-3.0": "this version of the gnu lesser general public license incorporates",
    "MIT": "permission is hereby granted free of charge to any person",
    "MPL-1.1": "commercial use means distribution or otherwise making the covered code",
    "MPL-2.0": "contributor means each individual or legal entity that creates",
    "OFL-1.1": "the goals of the open font license",
    "Unlicense": "this is free and unencumbered software released into the public domain",
}
GNU_GRANT = "redistribute it and or modify it under the terms of"
#: GNU licences: identifier, name, version and the date below the title.
GNU = (
    ("GPL-2.0", "gnu general public license", "2", "june 1991"),
    ("GPL-3.0", "gnu general public license", "3", "29 june 2007"),
    ("LGPL-2.0", "gnu library general public license", "2", "june 1991"),
    ("LGPL-2.1", "gnu lesser general public license", "2.1", "february 1999"),
    ("LGPL-3.0", "gnu lesser general public license", "3", "29 june 2007"),
    ("AGPL-3.0", "gnu affero general public license", "3", "19 november 2007"),
)
APACHE_GRANT = "under the apache license version 2.0 the license"
#: Standard file headers and titles of licence files: identifier, opening words, and all words.
HEADERS = (
    ("Apache-2.0", APACHE_GRANT, APACHE_GRANT + " you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("Apache-2.0", "apache license version 2.0 january 2004", "apache license version 2.0 january 2004"),
    ("MPL-2.0", "subject to the terms of the mozilla public license", "subject to the terms of the mozilla public license v 2.0 if a copy of the mpl was not distributed with this file you can obtain one at"),
    *((name, GNU_GRANT, f"{GNU_GRANT} the {title} as published by the free software foundation either version {version} of the license or at your option any later version")
      for name, title, version, _ in GNU),
    *((name, f"{title} version {version} {date}", f"{title} version {version} {date}") for name, title, version, date in GNU),
    *((f"CC-{short}-4.0", f"{title} 4.0 international", f"{title} 4.0 international") for short, title in (
        ("BY", "attribution"), ("BY-SA", "attribution sharealike"), ("BY-ND", "attribution noderivatives"), ("BY-NC", "attribution noncommercial"),
        ("BY-NC-SA", "attribution noncommercial sharealike"), ("BY-NC-ND", "attribution noncommercial noderivatives"))),
)
TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
#: Short terms that are nevertheless rare in ordinary text.
RARE = {"mit", "gnu", "bsd", "cc", "cc0", "nc", "sa", "mpl"}
SIMILAR = 0.75
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)\b"


@cache
def notices() -> tuple[tuple[str, str, str], ...]:
    """(licence, opening, words) of every standard header and whole licence text."""
    found = []
    for name, opening in TEXT_OPENINGS.items():
        text = package_files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8")
        words = " ".join(re.findall(TERM, text.lower()))
        found.append((name, opening, words[words.index(opening):]))
    return (*HEADERS, *found)


def template_weights(templates: Sequence[tuple[str, str]]) -> tuple[list[tuple[int, str, str, float]], dict[str, float], float]:
    """(template, licence, term, unit weight), the inverse document frequency of each term, and that of all others."""
    terms = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
    held = Counter(t for c in terms for t in c)
    idf = {t: log((len(terms) + 1) / n) for t, n in held.items()}
    rows = []
    for number, ((name, _), counts) in enumerate(zip(templates, terms)):
        length = sqrt(sum((n * idf[t]) ** 2 for t, n in counts.items()))
        rows += [(number, name, t, n * idf[t] / length) for t, n in counts.items()]
    return rows, idf, log(len(terms) + 1)


def needed_terms(weights: list[tuple[int, str, str, float]], least: float = SIMILAR) -> list[str]:
    """Terms of which a passage must have one to reach a cosine of ``least`` with any statement.

    For each statement, the weight of all its other terms is below ``least``.  Words that
    any text has are taken only if the rest is not enough.
    """
    found = set()
    for number in range(len(STATEMENTS)):
        rest = 1.0
        for _, _, term, weight in sorted((w for w in weights if w[0] == number), key=lambda w: (len(w[2]) < 4 and w[2] not in RARE, -w[3])):
            if rest < least**2 - 1e-9:
                break
            found.add(term)
            rest -= weight**2
    return sorted(found)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _can_match(passage: Column, idf: dict[str, float], other: float) -> Column:
    """False for passages whose words outside all statements already keep every cosine below ``SIMILAR``.

    No cosine exceeds the part of the passage's length that words of the statements make up.
    """
    weights = F.create_map(*[F.lit(x) for item in idf.items() for x in item])

    def enough(words: Column) -> Column:
        known = F.filter(words, lambda w: w.isin(list(idf)))
        return _with(known, lambda k: F.aggregate(
            F.array_distinct(k), F.lit(0.0), lambda total, t: total + F.pow(weights[t] * F.size(F.filter(k, lambda w: w == t)), F.lit(2.0)),
        ) * (1 - SIMILAR**2) >= (F.size(words) - F.size(k)) * (SIMILAR**2 * other**2) - 1e-9)

    return _with(F.regexp_extract_all(F.lower(passage), F.lit(f"({TERM})")), enough)


def _statements(files: DataFrame, weights: list[tuple[int, str, str, float]], idf: dict[str, float], other: float) -> DataFrame:
    """(doc_id, passage) of what may be a licence statement: a line, or two lines that follow one another."""
    needed = r"(?i)(?<![a-z0-9])(?:" + "|".join(t.replace(".", r"\.") for t in needed_terms(weights)) + r")(?![a-z0-9])"
    lines = F.filter(F.split(F.regexp_replace("text", OWNER, ""), "\n"), lambda x: F.trim(x) != "")
    return files.where(F.col("text").rlike(needed)).select("doc_id", lines.alias("lines")).select("doc_id", F.explode(F.flatten(F.transform(
        "lines", lambda x, i: F.array(x, F.concat_ws(" ", x, F.get("lines", i + 1)))))).alias("passage")).where(F.col("passage").rlike(needed)).where(_can_match(F.col("passage"), idf, other))


def _blocks(files: DataFrame) -> DataFrame:
    """(doc_id, passage) of every block that begins like a notice, as long as that notice.

    Blocks are words only, so line breaks, comment marks and punctuation make no difference.
    """
    sizes = sorted({(opening, len(words)) for _, opening, words in notices()})
    # One long word of each opening is quickly looked for in the raw text.
    marks = sorted({max(opening.split(), key=len) for opening, _ in sizes})
    lower = F.lower("text")
    some = files.where(_with(lower, lambda x: F.exists(F.array(*map(F.lit, marks)), lambda m: F.contains(x, m)))).select(
        "doc_id", F.array_join(F.regexp_extract_all(lower, F.lit(f"({TERM})")), " ").alias("words"))
    starts = F.broadcast(files.sparkSession.createDataFrame(sizes, "opening string, size int"))
    # The text between two openings; the first piece is what comes before any.
    pieces = F.split("words", F.col("opening"))
    found = some.join(starts, F.contains("words", "opening")).select("doc_id", "opening", "size", F.explode(F.slice(pieces, F.lit(2), F.size(pieces))).alias("rest"))
    # A word that the cut would split is left out.
    cut = F.substring(F.concat("opening", "rest", F.lit(" ")), F.lit(1), F.col("size") + 1)
    return found.select("doc_id", F.regexp_replace(cut, " [^ ]*$", "").alias("passage"))


def _best_matches(found: DataFrame, weights: list[tuple[int, str, str, float]], idf: dict[str, float], other: float) -> DataFrame:
    """(doc_id, best) of each passage in ``found`` that is similar to a template."""
    spark = found.sparkSession
    terms = found.select("passage").distinct().select(
        "passage", F.explode(F.regexp_extract_all(F.lower("passage"), F.lit(f"({TERM})"))).alias("term")).groupBy("passage", "term").count()
    known = F.broadcast(spark.createDataFrame(list(idf.items()), "term string, idf double"))
    weighted = terms.join(known, "term", "left").withColumn("weight", F.col("count") * F.coalesce("idf", F.lit(other)))
    length = weighted.groupBy("passage").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    templates = F.broadcast(spark.createDataFrame(weights, "template int, license string, term string, share double"))
    cosine = weighted.join(templates, "term").groupBy("passage", "template", "license").agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
    matched = cosine.join(length, "passage").withColumn("score", F.col("dot") / F.col("length")).where(F.col("score") >= SIMILAR)
    best = matched.groupBy("passage").agg(F.min(F.struct((F.col("license") == RESERVED).alias("reserved"), (-F.col("score")).alias("score"), "license")).alias("best"))
    return found.join(best, "passage").select("doc_id", "best")


def stated_licenses(files: DataFrame) -> DataFrame:
    """(doc_id, license, score) of the best match of each file that states a licence.

    Reserved rights count only where no licence is granted, as many notices have both.  Ties
    go to the licence that comes first in the alphabet.
    """
    short, long = template_weights(STATEMENTS), template_weights([(name, words) for name, _, words in notices()])
    matches = _best_matches(_statements(files, *short).distinct().checkpoint(), *short).union(
        _best_matches(_blocks(files).distinct().checkpoint(), *long))
    return matches.groupBy("doc_id").agg(F.min("best").alias("best")).select(
        "doc_id", F.col("best.license").alias("license"), (-F.col("best.score")).alias("score"))


def _ancestors(folder: Column) -> Column:
    """The folder and all folders above it, up to the root, which is empty."""
    parts = F.split(folder, "/")
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))


def scan_licenses(files: DataFrame) -> DataFrame:
    """(doc_id, path, license, score, origin) of every row of ``files`` (doc_id, path, text).

    ``origin`` is "stated" for a licence in the file's own text.  Other files inherit that
    of the licence file in the nearest directory above them; its path's folder is the
    origin.  Without either, all three are null, as for null texts without a path.
    """
    files = files.select("doc_id", "path", "text")
    stated = files.select("doc_id", "path").join(stated_licenses(files), "doc_id", "left")
    named = F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE)
    placed = stated.withColumn("folder", F.regexp_replace("path", "/?[^/]*$", "")).checkpoint()
    given = placed.where(named & F.col("license").isNotNull()).groupBy("folder").agg(F.min(F.struct(
        (-F.col("score")).alias("score"), "license")).alias("given")).withColumnRenamed("folder", "above")
    folders = placed.where("license is null and folder is not null").select("folder").distinct()
    inherited = folders.withColumn("above", F.explode(_ancestors(F.col("folder")))).join(given, "above").groupBy("folder").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("near"))
    own = F.col("license").isNotNull()
    return placed.join(inherited, "folder", "left").select(
        "doc_id", "path", F.coalesce("license", "near.given.license").alias("license"),
        F.coalesce("score", -F.col("near.given.score")).alias("score"), F.when(own, "stated").otherwise(F.col("near.above")).alias("origin"))
