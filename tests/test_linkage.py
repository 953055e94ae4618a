"""Record linkage on people with planted duplicates, made up for the test."""

import random

import pytest

from profilekit.operators import linkage
from profilekit.operators.linkage import link_people

ADDRESS = "struct<line1: string, city: string, postal_code: string, country: string>"
SCHEMA = f"user_id string, first_name string, last_name string, email string, phone string, address {ADDRESS}"


def made_up_people(n, seed=1):
    rng = random.Random(seed)
    name = lambda: "".join(rng.choice(("ka", "lo", "mi", "ren", "tu", "sha", "vel")) for _ in range(rng.randint(2, 4))).capitalize()
    for i in range(n):
        first, last = name(), name()
        street = (f"{rng.randint(1, 9999)} {name()} Road", "Town", f"{rng.randint(0, 99999):05}", "US")
        yield (f"u{i:04}", first, last, f"{first}.{last}{i}@example.org", f"{rng.randint(2000000000, 9999999999)}", street)


@pytest.fixture(scope="module")
def planted():
    rows = list(made_up_people(600))
    copies = [(f"{u}#2", f.upper(), l[0] + l[2:], None, *((p, None) if i % 2 else (None, a)))
              for i, (u, f, l, _, p, a) in enumerate(rows[:60])]
    return rows, copies


def test_duplicates_are_found_and_strangers_are_not(spark, planted):
    rows, copies = planted
    found = link_people(spark.createDataFrame(rows + copies, SCHEMA)).collect()
    want = {(c[0][:-2], c[0]) for c in copies}
    got = {(r.id_a, r.id_b) for r in found}
    assert len(got & want) >= 0.95 * len(want) and len(got - want) <= 0.05 * len(want)
    assert all(0.5 <= r.match_probability <= 1 for r in found)


def test_a_phone_shared_by_many_links_only_equal_names(spark, planted, monkeypatch):
    monkeypatch.setattr(linkage, "BLOCK_ROWS", 20)
    rows, copies = planted
    shared = [(*r[:4], "555 000 0000", r[5]) for r in rows[:400]] + rows[400:]  # a placeholder phone
    got = {(r.id_a, r.id_b) for r in link_people(spark.createDataFrame(shared + copies, SCHEMA)).collect()}
    assert len(got) <= len(copies) and {(c[0][:-2], c[0]) for c in copies if c[5]} <= got


def test_rows_without_details_and_empty_tables(spark):
    nobody = [(f"u{i}", None, None, "n/a", "n/a", None) for i in range(5)]
    assert link_people(spark.createDataFrame(nobody, SCHEMA)).count() == 0
    assert link_people(spark.createDataFrame([], SCHEMA)).count() == 0
