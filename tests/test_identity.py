"""Profile numbering, stable ids, linking, connected components and near duplicates."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from profilekit.operators import similarity
from profilekit.operators.numbering import dense_number
from profilekit.operators.similarity import near_duplicate_pairs
from profilekit.plans import identity


def test_dense_numbers_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).cast("string").alias("k"))
    for parts in (1, 3, 17):
        out = dense_number(df.repartition(parts), [F.col("k").asc()], name="n", partitions=5)
        got = sorted((r.k, r.n) for r in out.collect())
        want = sorted(zip(sorted(r.k for r in df.collect()), range(1, 501)))
        assert got == want


def _union_find_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_identity_components_match_union_find(spark, sf001, duck):
    got = {r.user_id: (r.cluster_id, r.size) for r in identity.identity_graph_components(spark, sf001).collect()}
    attrs = duck.execute("""
      SELECT DISTINCT user_id, a FROM (
        SELECT user_id, 'e:' || lower(trim(email, ' ')) AS a FROM crm_profiles WHERE lower(trim(email, ' ')) <> ''
        UNION ALL SELECT user_id, 'e:' || lower(trim(email, ' ')) FROM order_records WHERE lower(trim(email, ' ')) <> ''
        UNION ALL SELECT user_id, 'e:' || lower(trim(email, ' ')) FROM web_events WHERE lower(trim(email, ' ')) <> ''
        UNION ALL SELECT user_id, 'e:' || lower(trim(email, ' ')) FROM marketing_events WHERE lower(trim(email, ' ')) <> ''
        UNION ALL SELECT user_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM crm_profiles
          WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
        UNION ALL SELECT user_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM web_events
          WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
        UNION ALL SELECT user_id, 'd:' || device_id FROM mobile_events
        UNION ALL SELECT user_id, 's:' || session_id FROM web_events) WHERE user_id IS NOT NULL""").fetchall()
    nodes = {r[0] for r in duck.execute("""
      SELECT user_id FROM crm_profiles UNION SELECT user_id FROM order_records UNION SELECT user_id FROM web_events
      UNION SELECT user_id FROM mobile_events UNION SELECT user_id FROM marketing_events""").fetchall() if r[0] is not None}
    by_attr = {}
    for user, attr in attrs:
        by_attr.setdefault(attr, []).append(user)
    pairs = [(users[0], u) for users in by_attr.values() for u in users[1:]]
    labels = _union_find_components(pairs, nodes)
    sizes = {}
    for root in labels.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {n: (labels[n], sizes[labels[n]]) for n in nodes}


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_near_duplicates_match_all_pairs(spark, max_distance):
    # Made-up names for the test, with accents, swaps and repeated letters.
    names = ["anna lee", "ana lee", "anna leee", "hanna lee", "änna lee", "anna le", "bob ray", "bob roy", "bbo ray",
             "zoë kim", "zoe kim", "zo kim", "a b", "ab", "", "x"]
    rows = [(f"u{i:02d}", "00123" if i % 3 else "00999", n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "user_id string, postal string, name string")
    got = {(r.user_a, r.user_b, r.distance) for r in near_duplicate_pairs(df, "user_id", "postal", "name", max_distance).collect()}
    want = set()
    for ua, pa, na in rows:
        for ub, pb, nb in rows:
            if ua < ub and pa == pb and _levenshtein(na, nb) <= max_distance:
                want.add((ua, ub, _levenshtein(na, nb)))
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abc", max_size=3)), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=6))
def test_dense_numbers_property(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    out = dense_number(df, [F.col("k").asc_nulls_first()], name="n", partitions=parts)
    rows = sorted((r.n, r.k) for r in out.collect())
    assert [n for n, _ in rows] == list(range(1, len(keys) + 1))
    ordered = [k for _, k in rows]
    assert ordered == sorted(keys, key=lambda k: (k is not None, k or ""))


def test_common_names_take_part_once(spark):
    rows = [(f"u{i:03d}", "10115", "anna schmidt") for i in range(120)] + [("v", "10115", "anna schmitt"), ("w", "20095", "anna schmidt")]
    df = spark.createDataFrame(rows, "user_id string, postal string, name string")
    pairs = near_duplicate_pairs(df, "user_id", "postal", "name").collect()
    assert len(pairs) == len({(r.user_a, r.user_b) for r in pairs}) == 120 * 119 // 2 + 120
    assert {r.distance for r in pairs if "v" in (r.user_a, r.user_b)} == {1}


def _people(spark, n):
    """Made-up names of which neighbours are one or two letters apart."""
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    return spark.range(n).select(F.col("id").cast("string").alias("user_id"), F.lit("10115").alias("postal"), letters.alias("name"))


def test_large_blocks_give_the_same_pairs_and_are_not_broadcast(spark, monkeypatch, capsys):
    people = _people(spark, 120)
    want = sorted(near_duplicate_pairs(people, "user_id", "postal", "name").collect())
    monkeypatch.setattr(similarity, "SMALL_BLOCK", 50)
    pairs = near_duplicate_pairs(people, "user_id", "postal", "name")
    assert sorted(pairs.collect()) == want and len(want) > 120
    capsys.readouterr()
    near_duplicate_pairs(people, "user_id", "postal", "name").explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [" in line and "_variant#" in line.split("]")[0]]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_small_blocks_are_compared_without_deletion_variants(spark, monkeypatch):
    people = _people(spark, 60)
    want = sorted(near_duplicate_pairs(people, "user_id", "postal", "name").collect())
    monkeypatch.setattr(similarity, "deletion_variants", lambda c: F.array(F.raise_error(F.lit("not needed")).cast("string")))
    assert sorted(near_duplicate_pairs(people, "user_id", "postal", "name").collect()) == want
