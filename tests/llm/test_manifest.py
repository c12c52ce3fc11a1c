"""The manifest against a tree built in plain Python, and proofs of changed rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from surveylens.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(level):
    """(paths as lists of (left, right), root) of a list of digests."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append((level[i - 1] if i % 2 else None, level[i + 1] if i % 2 == 0 and i + 1 < len(level) else None))
        at = [i // 2 for i in at]
        level = [sha(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return paths, level[0]


def plain_manifest(rows):
    """{(id, digest): (subroot, root, path)} of rows (id, group, digest)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r[2] for r in groups[g]]) for g in names}
    above, root = plain_tree([trees[g][1] for g in names])
    return sorted((str(r[0]), r[2], trees[g][1], root, path + up)
                  for g, up in zip(names, above) for r, path in zip(groups[g], trees[g][0]))


# One leaf, a full storey, one leaf beyond it, and two storeys; with a null group, ids that repeat and null ids.
@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 256, None: 1}, {"a": 257, "é": 3, "b": 2}, {"a": 1500, None: 5}])
def test_equals_a_plain_tree(spark, sizes):
    rows = [(i // 2 or None, g, sha(str(i % 97)), "clash") for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "id long, lang string, digest string, place string").withColumn("root", F.lit(1))
    got = manifest.manifest(leaves, "lang", "id")
    assert got.columns == ["id", "lang", "place", "digest", "subroot", "root", "path"]
    found = sorted((str(r["id"]), r["digest"], r["subroot"], r["root"], [tuple(s) for s in r["path"]]) for r in got.collect())
    assert found == plain_manifest([r[:3] for r in rows])


def test_only_changed_rows_fail(spark):
    rows = [(i, "x", sha(str(i))) for i in range(300)]
    got = manifest.manifest(spark.createDataFrame(rows, "id long, lang string, digest string"), "lang", "id")
    start = F.when(F.col("id") == 7, F.lit(sha("other"))).otherwise(F.col("digest"))
    wrong = got.filter(manifest.fold(start, F.col("path")) != F.col("root")).collect()
    assert [r["id"] for r in wrong] == [7]


def test_no_rows(spark):
    empty = spark.createDataFrame([], "id long, lang string, digest string")
    assert manifest.manifest(empty, "lang", "id").count() == 0


def test_values_cannot_run_together(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", None)], "x string, y string")
    digests = [r[0] for r in rows.select(manifest.row_digest(F.col("x"), F.col("y"))).collect()]
    assert digests[0] == sha("2:ab1:c") and digests[2] == sha("-1:-") and len(set(digests)) == 5
