"""Entropy balancing: targets, tilts against a direct solution, and whole copies."""

import math
import re

import pytest
from pyspark.sql import functions as F

from profilekit.llm import mixture

# Texts made up for the tests: sources of uneven size, a null source, blank, null and repeated rows.
ROWS = [(i, " ".join(["w"] * (i * 7 % 90)), f"s{i % 3 if i % 4 else 0}", 0) for i in range(300)]
ROWS += [(900, None, "s1", 0), (901, " \n", None, 0), (902, "a b c", None, 0), ROWS[5], (None, "x " * 40, "s2", 0)]


def targets_of(sizes, weights, share, most):
    """Shares by weight; what a source can't give is dealt out again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    given, left, full = {}, share * sum(sizes.values()), set()
    while True:
        open_ = [s for s in order if s not in full]
        given = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_} if open_ else {}
        over = {s for s in given if given[s] > most * sizes[s]}
        if not over:
            return given | {s: most * sizes[s] for s in full}
        full |= over
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string, tilt int")


def test_rates_are_the_exponential_solution(docs):
    sizes = mixture._saved(mixture._sized(docs, "doc_id", "text", "source"), "sizes")
    found = {r["source"]: r for r in mixture.fit_mixture(sizes).collect()}
    by_source = {}
    for _, text, source, _ in ROWS:
        by_source.setdefault(source, []).append(len(re.findall(mixture.WORD, text or "")))
    want = targets_of({s: sum(v) for s, v in by_source.items()}, (3, 1, 2), 1.5, 2)
    for source, counts in by_source.items():
        row, mean = found[source], sum(counts) / sum(c > 0 for c in counts)
        assert row["target"] == pytest.approx(want[source])
        words = sum(c * min(2, math.exp(min(row["tilt"] * c / mean, 1))) for c in counts)
        assert words == pytest.approx(want[source], rel=1e-6)


def test_copies_come_near_the_targets_and_reruns_agree(docs):
    mixed = mixture.mix_sources(docs)
    assert mixed.columns == docs.columns
    size = F.coalesce(F.regexp_count("text", F.lit(mixture.WORD)), F.lit(0))
    taken = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(size)).collect()}
    sizes = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum(size)).collect()}
    for source, target in targets_of(sizes, (3, 1, 2), 1.5, 2).items():
        assert abs(taken[source] - target) <= 5
    used = {r[0]: r[1] for r in mixed.groupBy("doc_id").count().collect()}
    assert max(n for i, n in used.items() if i != ROWS[5][0]) <= 2 and used.get(ROWS[5][0], 0) <= 4
    assert sorted(mixed.collect(), key=repr) == sorted(mixture.mix_sources(docs.repartition(7)).collect(), key=repr)


def test_an_empty_table_gives_no_rows(docs):
    assert mixture.mix_sources(docs.limit(0)).count() == 0
