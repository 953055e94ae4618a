"""Merkle manifest against trees built level by level in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from profilekit.llm import manifest
from profilekit.llm.manifest import build_manifest, verify_rows

COLUMNS = ("doc_id", "lang", "text")
# Rows made up for the tests: null groups, null and empty texts, a repeated row, a lone leaf.
ROWS = [(i, None if i % 5 == 0 else f"l{i % 3}", None if i % 7 == 0 else "é" * (i % 4), 1) for i in range(41)]
ROWS += [ROWS[3], (99, "z", "alone", 1), (None, "l1", "no id", 1)]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def siblings(levels, at):
    for level in levels[:-1]:
        yield at % 2, level[at ^ 1] if at ^ 1 < len(level) else ""
        at //= 2


def expected(rows, changed):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, g))
    trees = {g: tree([leaf(r) for r in groups[g]]) for g in names}
    top = tree([trees[g][-1][0] for g in names])
    for k, g in enumerate(names):
        for i, row in enumerate(groups[g]):
            proof, folded = [*siblings(trees[g], i), *siblings(top, k)], leaf(changed(row))
            for left, other in proof:
                folded = digest(other + folded if left else folded + other)
            root = top[-1][0]
            yield row[0], leaf(row), trees[g][-1][0], root, digest("".join(o for _, o in proof)), folded, folded == root


@pytest.mark.parametrize("page_levels", [8, 2])
def test_proofs_lead_to_the_root_unless_the_row_changed(spark, monkeypatch, page_levels):
    monkeypatch.setattr(manifest, "PAGE_LEVELS", page_levels)
    monkeypatch.setattr(manifest, "_PAGE", 1 << page_levels)
    docs = spark.createDataFrame(ROWS, "doc_id long, lang string, text string, tree int")
    stored = build_manifest(docs, COLUMNS)
    now = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 1, "changed").otherwise(F.col("text")))
    got = [tuple(r) for r in verify_rows(now, stored, COLUMNS).collect()]

    def changed(row):
        return (*row[:2], "changed") if row[0] is not None and row[0] % 4 == 1 else row

    assert sorted(got, key=repr) == sorted(expected(ROWS, changed), key=repr)


def test_unknown_rows_are_not_verified_and_an_empty_table_has_none(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, lang string, text string")
    stored = build_manifest(docs, COLUMNS)
    other = verify_rows(docs.withColumn("doc_id", F.lit(2).cast("long")), stored, COLUMNS).first()
    assert other["verified"] is False and other["leaf"] is None
    assert verify_rows(docs, stored, COLUMNS).first()["verified"]
    assert verify_rows(docs.limit(0), build_manifest(docs.limit(0), COLUMNS), COLUMNS).count() == 0
