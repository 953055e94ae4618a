"""Probabilistic record linkage: which rows describe the same person, and how likely.

Pairs worth comparing share a phone, an e-mail or an address and the first letter of the first
name, or have the same first and nearly the same last name. Each pair is described by how its
details agree, and the probability that it is one person follows from two rates per detail: how
often it agrees for the same person, and how often by chance. Chance rates are counted over all
rows and over random pairs. The others, and the number of duplicates, are learned without
labels by expectation-maximisation over the counts of the few hundred possible patterns.

Agreement on a rare name says more than on a common one: the chance rate of an equal name is
the share of rows that hold it.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.functions.contact import email_well_formed, match_phone, name_block_key, normalize_email
from profilekit.operators.similarity import near_duplicate_pairs
from profilekit.session import materialize

DETAILS = ["first", "last", "email", "phone", "street"]
NAMES = ["first", "last"]
MISSING, DIFFERENT, NEAR, EQUAL = -1, 0, 1, 2
NEAR_EDITS = 2
BLOCK_ROWS = 200
NAME_HOLDERS = 20
RANDOM_GROUP = 8
EM_ROUNDS = 100


def comparable(customers: DataFrame) -> DataFrame:
    """``id`` and the details in comparable form; unusable ones are NULL."""
    def text(c: Column | str) -> Column:
        return F.nullif(F.lower(F.trim(c)), F.lit(""))

    phone, email = match_phone("phone"), normalize_email("email")
    return customers.select(
        F.col("user_id").alias("id"), text("first_name").alias("first"), text("last_name").alias("last"),
        F.when(email_well_formed(email), email).alias("email"), F.when(F.length(phone) >= 7, phone).alias("phone"),
        F.concat_ws(" ", text("address.line1"), F.coalesce(text("address.postal_code"), F.lit(""))).alias("street"),
        text("address.line1").isNotNull().alias("_has_street"),
    ).withColumn("street", F.when(F.col("_has_street"), F.col("street"))).drop("_has_street")


def _shares(people: DataFrame, rows: int) -> DataFrame:
    """``people`` with the share of rows that hold the same first and last name."""
    for name in NAMES:
        held = people.where(F.col(name).isNotNull()).groupBy(name).agg((F.count(F.lit(1)) / rows).alias(f"{name}_share"))
        people = people.join(held, name, "left")
    return people


def _pairs(rows: DataFrame, key: str) -> DataFrame:
    a, b = (rows.select(key, F.col("id").alias(i)) for i in ("id_a", "id_b"))
    return a.join(b, key).where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b")


def candidate_pairs(people: DataFrame) -> DataFrame:
    """Distinct pairs worth comparing.

    Where very many rows share a contact detail, such as a placeholder phone, only those with
    nearly the same name are paired, found without comparing all of them. A name that many
    people hold proves nothing alone; such people are paired by their contact details.
    """
    initial = F.coalesce(name_block_key("first"), F.lit(""))
    contacts = reduce(DataFrame.unionByName, [
        people.where(F.col(c).isNotNull()).select("id", "first", "last", F.concat_ws("|", F.lit(c), initial, c).alias("block"))
        for c in ("email", "phone", "street")])
    sizes = contacts.groupBy("block").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    shared = contacts.join(sizes, "block")
    full_name = F.concat_ws(" ", "first", "last").alias("name")
    crowded = near_duplicate_pairs(shared.where(F.col("rows") > BLOCK_ROWS).select("id", "block", full_name), "id", "block", "name")
    named = people.where("first IS NOT NULL AND last IS NOT NULL").select("id", "first", "last")
    rare = named.groupBy("first", "last").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") <= NAME_HOLDERS)
    alike = near_duplicate_pairs(named.join(rare, ["first", "last"], "left_semi"), "id", "first", "last")
    found = [d.select(F.col("user_a").alias("id_a"), F.col("user_b").alias("id_b")) for d in (crowded, alike)]
    return reduce(DataFrame.unionByName, [_pairs(shared.where(F.col("rows") <= BLOCK_ROWS), "block"), *found]).distinct()


def _level(detail: str) -> Column:
    """How a detail of the rows ``_a`` and ``_b`` of a pair agrees."""
    x, y = F.col(f"{detail}_a"), F.col(f"{detail}_b")
    found = F.when(x.isNull() | y.isNull(), MISSING).when(x == y, EQUAL)
    if detail in NAMES:
        found = found.when(F.levenshtein(x, y) <= NEAR_EDITS, NEAR)
    return found.otherwise(DIFFERENT).alias(detail)


def compare(people: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair how each detail agrees, and the shares of the names of its first row."""
    a = people.select(*[F.col(c).alias(f"{c}_a" if c in ("id", *DETAILS) else c) for c in people.columns])
    b = people.select("id", *DETAILS).select(*[F.col(c).alias(f"{c}_b") for c in ("id", *DETAILS)])
    shares = [f"{n}_share" for n in NAMES]
    return pairs.join(a, "id_a").join(b, "id_b").select("id_a", "id_b", *[_level(d) for d in DETAILS], *shares)


def chance_rates(people: DataFrame, rows: int) -> dict[str, list[float]]:
    """How often two random rows differ, nearly agree and agree in each detail."""
    slots = max(rows // RANDOM_GROUP, 1)
    # Rows bring their names to the slot, so that the pairs, which are many more, stay where they are made.
    dealt = people.select(F.pmod(F.xxhash64("id"), F.lit(slots)).alias("slot"), "id", *NAMES)
    a, b = (dealt.select("slot", *[F.col(c).alias(f"{c}_{side}") for c in ("id", *NAMES)]) for side in "ab")
    levels = a.join(b, "slot").where(F.col("id_a") < F.col("id_b")).select(*[_level(d) for d in NAMES])
    near = levels.select(*[((F.count_if(F.col(d) == NEAR) + 0.5) / (F.count_if(F.col(d) != MISSING) + 1)).alias(d) for d in NAMES]).first()
    rates = {}
    for d in DETAILS:
        held = people.where(F.col(d).isNotNull()).groupBy(d).agg(F.count(F.lit(1)).cast("double").alias("n"))
        squares, total = held.select(F.sum(F.col("n") * F.col("n")), F.sum("n")).first()
        equal = squares / total**2 if total else 0.5
        close = near[d] if d in NAMES else 0.0
        rates[d] = [max(1 - equal - close, 1e-9), close, equal]
    return rates


def learn_rates(patterns: list[tuple], chance: dict[str, list[float]], rows: int) -> tuple[float, dict[str, list[float]]]:
    """Share of duplicates among all pairs, and per detail how often duplicates differ, nearly
    agree and agree, from (levels of all details ..., pairs) counts."""
    levels, counts = np.array([p[:-1] for p in patterns]), np.array([p[-1] for p in patterns], float)
    every_pair = max(rows * (rows - 1) / 2, 1.0)
    same = {d: np.array([0.1, 0.2, 0.7]) if d in NAMES else np.array([0.1, 0.0, 0.9]) for d in DETAILS}
    share = min(rows * 0.05 / every_pair, 0.5)
    for _ in range(EM_ROUNDS):
        odds = np.full(len(counts), share / (1 - share))
        for i, d in enumerate(DETAILS):
            ratio = same[d] / np.maximum(chance[d], 1e-300)
            odds *= np.where(levels[:, i] == MISSING, 1.0, ratio[levels[:, i]])
        weight = counts * odds / (1 + odds)
        share = min(max(weight.sum() / every_pair, 1e-300), 0.5)
        for i, d in enumerate(DETAILS):
            seen = np.array([weight[levels[:, i] == v].sum() for v in (DIFFERENT, NEAR, EQUAL)])
            # A few imagined pairs keep rates off zero where hardly any duplicate has the detail.
            prior = np.array([0.1, 0.2 if d in NAMES else 0.0, 0.7])
            same[d] = (seen + prior) / (seen + prior).sum()
    return share, {d: list(map(float, v)) for d, v in same.items()}


def link_people(customers: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs ``id_a`` < ``id_b`` that are the same person with a ``match_probability`` of at least ``least``.

    ``customers`` has one row per ``user_id``, with names, ``email``, ``phone`` and ``address``.
    """
    people = materialize(comparable(customers))
    rows = people.count()
    people = materialize(_shares(people, max(rows, 1)))
    compared = materialize(compare(people, candidate_pairs(people)))
    # At most one row per pattern: 4 x 4 x 3 x 3 x 3.
    patterns = [tuple(r) for r in compared.groupBy(*DETAILS).count().collect()]
    if not patterns:
        return compared.select("id_a", "id_b", F.lit(0.0).alias("match_probability"))
    chance = chance_rates(people, rows)
    share, same = learn_rates(patterns, chance, rows)
    evidence = F.lit(math.log(share / (1 - share)))
    for d in DETAILS:
        for level in (DIFFERENT, NEAR, EQUAL) if d in NAMES else (DIFFERENT, EQUAL):
            by_chance = F.log(f"{d}_share") if d in NAMES and level == EQUAL else F.lit(math.log(chance[d][level]))
            evidence += F.when(F.col(d) == level, F.lit(math.log(same[d][level])) - by_chance).otherwise(0.0)
    scored = compared.select("id_a", "id_b", (1 / (1 + F.exp(-evidence))).alias("match_probability"))
    return scored.where(F.col("match_probability") >= least)
