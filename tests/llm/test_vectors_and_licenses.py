"""Near-duplicate vectors against all pairs, and the licence scan on a small tree of files."""

from importlib.resources import files

import numpy as np

from pagetables.llm.licenses import TEXT_OPENINGS, scan_licenses
from pagetables.llm.near_vectors import near_vectors


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(0)
    rows = []
    for group in range(30):
        base = rng.normal(size=16)
        rows += [((base + rng.normal(0, 0.04, 16)).tolist(), group % 3) for _ in range(rng.integers(1, 12))]
    usable = len(rows)
    rows += [(None, 1), ([], 1), ([0.0] * 16, 1), ([None] + [1.0] * 15, 1), ([float("nan")] * 16, 1), ([float("inf")] * 16, 1), (rows[0][0], None)]
    unit = np.array([v for v, _ in rows[:usable]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([n for _, n in rows[:usable]])
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    group = np.arange(usable)
    for _ in range(usable):
        group = np.array([group[own].min() for own in links])
    frame = spark.createDataFrame([(i, v, n, "clash") for i, (v, n) in enumerate(rows)], "vec_id long, embedding array<double>, label int, kept string")
    found = {r.vec_id: r for r in near_vectors(frame).collect()}
    assert [(found[i].n_links, found[i].component_id) for i in range(usable)] == list(zip((links.sum(1) - 1).tolist(), group.tolist()))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(usable, len(rows)))
    assert near_vectors(frame.limit(0)).count() == 0


def test_pairs_in_a_crowd_of_related_vectors_are_found(spark):
    rng = np.random.default_rng(1)
    crowd = rng.normal(size=256) + rng.normal(0, 0.176, (2000, 256))
    crowd[1980:] = crowd[:20] + rng.normal(0, 0.12, (20, 256))
    crowd[100:200] = crowd[100]
    unit = crowd / np.linalg.norm(crowd, axis=1)[:, None]
    links = unit @ unit.T >= 0.98
    assert (links[:20, 1980:].diagonal()).all() and np.median(unit @ unit.T) > 0.96
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(crowd.tolist())], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_vectors(frame).collect()}
    assert [found[i] for i in range(2000)] == (links.sum(1) - 1).tolist()


def test_licences_are_read_or_inherited_from_the_nearest_folder(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/COPYING", "This work is licensed under the GNU\nGeneral Public License, version 3."),
        (3, "a/b/c/x.txt", "words only"), (4, "a/x.txt", None), (5, "y.txt", ""), (6, None, "no path"),
        (7, "a/b/own.txt", "text\nLicensed under the Apache License, Version 2.0.\nmore text"), (7, "a/b/own.txt", "the license of the text"),
    ]
    frame = spark.createDataFrame([(*f, "clash") for f in rows], "doc_id long, path string, text string, license string")
    found = {(r.doc_id, r.license, r.origin) for r in scan_licenses(frame).collect()}
    assert found == {(1, "MIT", "stated"), (2, "GPL-3.0", "stated"), (3, "GPL-3.0", "a/b"), (4, "MIT", "a"), (5, None, None), (6, None, None),
                     (7, "Apache-2.0", "stated")}
    assert scan_licenses(frame.limit(0)).count() == 0


def test_standard_headers_and_whole_licence_texts_are_found(spark):
    # File headers in their usual wording; the owners are made up for the test.
    gnu = """# This file is part of Foo.
#
# Foo is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.

import os
"""
    apache = """/*
 * Licensed to Foo under one or more contributor license agreements. Foo licenses this file
 * to You under the Apache License, Version 2.0 (the "License"); you may not use this file
 * except in compliance with the License.  You may obtain a copy of the License at
 */"""
    expected = [
        ("LicenseRef-all-rights-reserved", "Copyright 2020 Foo. All rights reserved."), ("GPL-3.0", gnu.format("", "3")), ("GPL-2.0", gnu.format("", "2")),
        ("LGPL-2.1", gnu.format("Lesser ", "2.1")), ("AGPL-3.0", gnu.format("Affero ", "3")), ("Apache-2.0", apache),
        ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n"),
        (None, "Anyone may redistribute it and modify it; the software license is a topic of its own."),
    ]
    for name in TEXT_OPENINGS:
        text = files("pagetables.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")
        expected += [(name, text), (name, "Copyright (c) 2020 Foo. All rights reserved.\n\n" + text)]
    rows = [(i, f"{i}/COPYING", text) for i, (_, text) in enumerate(expected)] + [(len(expected), "1/src/main.c", "int main;")]
    found = {r.doc_id: (r.license, r.origin) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert [found[i][0] for i in range(len(expected))] == [name for name, _ in expected]
    assert found[len(expected)] == ("GPL-3.0", "1")
