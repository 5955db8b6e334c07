"""The Merkle manifest against a recursive version in plain Python. All rows are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cantus.llm.merkle_manifest import build_manifest, fold, leaf_digest, path_digest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, path string, tree long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """Root of the nodes and the siblings of each, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = range(k - k % 3, min(k - k % 3 + 3, len(nodes)))
            paths[i] += [nodes[j] for j in run if j != k]
        nodes = [digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
        at = [k // 3 for k in at]
    return nodes[0], paths


def expected(rows):
    sources = {}
    for r in rows:
        sources.setdefault(r[1], []).append((r[0], digest(*map(encoded, r[:5]))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf for _, leaf in sorted(sources[s])]) for s in names}
    root, upper = climb([trees[s][0] for s in names])
    out = []
    for s, above in zip(names, upper, strict=True):
        for (doc_id, leaf), path in zip(sorted(sources[s]), trees[s][1], strict=True):
            out.append((doc_id, leaf, trees[s][0], root, digest(*path, *above), root))
    return sorted(out)


def found(spark, rows, levels):
    docs = spark.createDataFrame([(*r, "x", "y", 7) for r in rows], COLUMNS)
    leaves = docs.select("doc_id", "source", leaf_digest().alias("leaf"))
    proven = build_manifest(leaves, levels)
    return sorted(tuple(r) for r in proven.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")), fold(F.col("leaf"), F.col("path"))).collect())


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_equals_the_recursive_version(spark, levels):
    sizes = {None: 4, "": 1, "b": 30, "a": 10, "Z": 2, "é": 9, "z": 3, "big": 1}
    rows, doc_id = [], 0
    for source, n in sizes.items():
        for k in range(n):
            doc_id += 1
            text = [None, "", "one\ntwo", "ü" * 50_000][k % 4]
            rows.append((doc_id * 7919 % 1000, source, "en" if k % 2 else None, None if k == 1 else k, text))
    rows.append(rows[5])  # a repeated row
    assert found(spark, rows, levels) == expected(rows)


def test_one_row_and_none(spark):
    row = (1, "s", "en", 2, "hi")
    assert found(spark, [row], 2) == expected([row])
    assert found(spark, [], 2) == []


def test_a_changed_row_leads_elsewhere(spark):
    rows = [(i, "s", "en", 3, f"a\n{i}") for i in range(11)]
    changed = F.when(F.col("doc_id") == 4, F.lit("a4")).otherwise(F.col("text"))
    docs = spark.createDataFrame([(*r, "x", "y", 7) for r in rows], COLUMNS)
    proven = build_manifest(docs.select("doc_id", "source", leaf_digest().alias("leaf"), leaf_digest(text=changed).alias("now")))
    wrong = proven.filter(fold(F.col("now"), F.col("path")) != F.col("root")).select("doc_id").collect()
    assert [r.doc_id for r in wrong] == [4]
