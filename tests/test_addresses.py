"""Splitting one-line addresses, measured on addresses that the model has not seen."""

import random

from pyspark.sql import functions as F

from profilekit.operators.addresses import PARTS, learn_addresses, parse_address


def made_up_addresses(n):
    rng = random.Random(4)
    name = lambda: "".join(rng.choice(("ka", "lo", "mi", "ren", "tu", "sha", "vel")) for _ in range(rng.randint(2, 4)))
    for _ in range(n):
        parts = {"line1": f"{rng.randint(1, 9999)} {name()} {rng.choice(('road', 'lane', 'st'))}", "city": rng.choice((name(), f"new {name()}")),
                 "postal_code": f"{rng.randint(0, 99999):05}", "country": rng.choice(("us", "de", "gb"))}
        order = [p for p in rng.choice((PARTS, [PARTS[i] for i in (0, 2, 1, 3)])) if p in ("line1", "city") or rng.random() < 0.9]
        yield [(p, parts[p]) for p in order]


def test_unseen_addresses_are_split_right(spark):
    rows = [(i, parts) for i, parts in enumerate(made_up_addresses(1500))]
    frame = spark.createDataFrame(rows, "id int, parts array<struct<part: string, text: string>>")
    model = learn_addresses(frame.where("id >= 500"))
    text = F.array_join("parts.text", " ")
    got = frame.where("id < 500").select("id", text.alias("text"), parse_address(text, model).alias("p")).select("id", "text", "p.*").collect()
    right = sum({p: r[p] for p in PARTS if r[p] is not None} == dict(rows[r["id"]][1]) for r in got)
    assert right >= 0.95 * len(got)
    assert all(sorted(" ".join(r[p] for p in PARTS if r[p] is not None).split(" ")) == sorted(r["text"].split(" ")) for r in got)


def test_odd_addresses_and_an_untrained_model(spark):
    odd = spark.createDataFrame([(None,), ("",), ("road",), ("1  x " * 3000,)], "text string")
    frame = spark.createDataFrame([(p,) for p in made_up_addresses(50)], "parts array<struct<part: string, text: string>>")
    for examples in (frame, frame.limit(0)):
        got = odd.select("text", parse_address(F.col("text"), learn_addresses(examples)).alias("p")).select("text", "p.*").collect()
        assert all(got[0][p] is None for p in PARTS)
        assert all(sum(len(r[p].split(" ")) for p in PARTS if r[p] is not None) == len(r["text"].split(" ")) for r in got[1:])
