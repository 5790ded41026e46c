"""The Merkle manifest against a tree built by plain recursion."""

import hashlib

from pyspark.sql import functions as F

from pagetables.llm.merkle import build_manifest, fold, row_hash


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root of ``nodes`` and the (left, right) siblings on each one's way to it."""
    if len(nodes) < 2:
        return nodes[0], [[] for _ in nodes]
    runs = [nodes[at:at + 8] for at in range(0, len(nodes), 8)]
    root, above = climb([digest(*run) for run in runs])
    return root, [[("".join(run[:i]), "".join(run[i + 1:])), *above[n]] for n, run in enumerate(runs) for i in range(len(run))]


def test_manifest_equals_a_plain_tree(spark):
    # Sizes at and around a run of eight and a block of 4,096 nodes, and far more rows in one tree than in others.
    sizes = {None: 1, "": 8, "a": 9, "b": 64, "é": 513, "z": 9001}
    texts = {0: None, 1: "", 2: "Ä 😀\n" * 50, 3: "x" * 100_000}
    rows = [(None if i == 5 else i, texts.get(i % 1000, f"t{i % 7}"), lang, "clash") for lang, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, root string").repartition(5)
    values = [F.col(c) for c in ("doc_id", "lang", "text")]
    manifest = build_manifest(frame, "lang", "doc_id", row_hash(*values), {"lang": F.col("lang"), "changed": row_hash(F.col("doc_id") + 1, *values[1:])})
    found = {(r.lang, r.doc_id): r for r in manifest.select("*", fold(F.col("leaf"), F.col("proof")).alias("same"), fold(F.col("changed"), F.col("proof")).alias("other")).collect()}

    def leaf(*values):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    trees = {lang: sorted([r for r in rows if r[2] == lang], key=lambda r: (r[0] is not None, r[0])) for lang in sizes}
    climbed = {lang: climb([leaf(i, lang, text) for i, text, _, _ in own]) for lang, own in trees.items()}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, above = climb([climbed[lang][0] for lang in order])
    assert len(found) == len(rows)
    for lang, own in trees.items():
        for (i, text, _, _), proof in zip(own, climbed[lang][1]):
            row = found[lang, i]
            assert (row.leaf, row.subroot, row.root) == (leaf(i, lang, text), climbed[lang][0], root)
            assert [tuple(s) for s in row.proof] == proof + above[order.index(lang)]
            assert row.same == root and (row.other != root) == (i is not None)


def test_repeated_rows_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, lang string")
    rows = build_manifest(frame, "lang", "doc_id", row_hash(F.col("doc_id"))).collect()
    assert len(rows) == 3 and len({r.root for r in rows}) == 1
    assert build_manifest(frame.limit(0), "lang", "doc_id", row_hash(F.col("doc_id"))).count() == 0
