"""Splitting one-line addresses into their parts with a trained sequence model.

A hidden Markov model reads an address word by word. Its states say which part a word belongs
to, which part came before, and whether the word begins, continues or ends its part; they and
their order are learned from addresses whose parts are known. A common word speaks for itself, a
rare one by its shape (``4711`` is ``9999``). The counts come from all examples; the model keeps
the ``VOCABULARY`` most common words. The most probable way through the states gives the parts,
so every word belongs to exactly one part, in order.

An address that fits no learned order is a street line as a whole; NULL stays NULL.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.session import share_library

PARTS = ["line1", "city", "postal_code", "country"]
VOCABULARY = 50_000
LEAST_COUNT = 5
SMOOTHING = 0.01


@dataclass(frozen=True)
class AddressModel:
    """Logarithms of the rates of steps between states and of tokens in a state."""

    states: list[str]
    start: np.ndarray
    steps: np.ndarray
    end: np.ndarray
    tokens: dict[str, np.ndarray]
    unseen: np.ndarray


def word_shape(word: Column) -> Column:
    """Digits as ``9``, runs of letters as ``a``."""
    return F.regexp_replace(F.regexp_replace(word, r"\d", "9"), r"\p{L}+", "a")


def _shape(word: str) -> str:
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", word, flags=re.ASCII))


def learn_addresses(examples: DataFrame, parts: str = "parts") -> AddressModel:
    """Learn from ``parts``: arrays of (part, text) in the order of the address."""
    share_library(examples.sparkSession)
    tagged = f"""flatten(transform({parts}, (p, k) -> transform(split(p.text, ' '), (w, i) -> struct(w AS word, concat_ws('/',
        p.part, if(k = 0, '', {parts}[k - 1].part), if(i = 0, 'first', ''),
        if(i = size(split(p.text, ' ')) - 1, 'last', '')) AS state))))"""
    words = examples.select(F.expr(tagged).alias("words")).where(F.size("words") > 0)
    steps = words.select(F.explode(F.expr(
        "transform(sequence(0, size(words)), i -> struct(if(i = 0, '', words[greatest(i - 1, 0)].state) AS before,"
        " coalesce(get(words, i).state, '') AS after))")).alias("s")).groupBy("s.before", "s.after").count().collect()
    seen = words.select(F.explode("words").alias("w")).groupBy("w.word", "w.state").count()
    common = seen.groupBy("word").agg(F.sum("count").alias("n")).where(F.col("n") >= LEAST_COUNT).orderBy(
        F.desc("n"), "word").limit(VOCABULARY).select("word", F.lit(True).alias("common"))
    token = F.when(F.col("common"), F.concat(F.lit("="), F.col("word"))).otherwise(word_shape(F.col("word")))
    counts = seen.join(common, "word", "left").groupBy(token.alias("token"), "state").agg(F.sum("count").alias("n")).collect()

    states = sorted({r["before"] for r in steps} - {""})
    place = {s: i for i, s in enumerate(states)}
    moves, totals = np.zeros((len(states) + 1, len(states) + 1)), np.zeros(len(states))
    for r in steps:
        moves[place.get(r["before"], -1), place.get(r["after"], -1)] = r["count"]
    tokens: dict[str, np.ndarray] = {}
    for r in counts:
        tokens.setdefault(r["token"], np.full(len(states), SMOOTHING))[place[r["state"]]] += r["n"]
        totals[place[r["state"]]] += r["n"]
    with np.errstate(divide="ignore"):
        rates = np.log(moves / np.maximum(moves.sum(axis=1, keepdims=True), 1))
    scale = np.log(totals + SMOOTHING * (len(tokens) + 1))
    return AddressModel(states, rates[-1, :-1], rates[:-1, :-1], rates[:-1, -1],
                        {t: np.log(n) - scale for t, n in tokens.items()}, math.log(SMOOTHING) - scale)


def split_address(text: str, model: AddressModel) -> dict[str, str]:
    """The parts of one address by the most probable way through the states."""
    if not model.states:
        return {PARTS[0]: text}
    words = text.split(" ")
    score, came = None, []
    for word in words:
        fit = model.tokens.get(f"={word}")
        fit = model.tokens.get(_shape(word), model.unseen) if fit is None else fit
        if score is None:
            score = model.start + fit
        else:
            ways = score[:, None] + model.steps
            came.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + fit
    score = score + model.end
    if score.max() == -math.inf:
        return {PARTS[0]: text}
    path = [int(score.argmax())]
    for back in reversed(came):
        path.append(int(back[path[-1]]))
    found: dict[str, list[str]] = {}
    for word, state in zip(words, reversed(path)):
        found.setdefault(model.states[state].split("/")[0], []).append(word)
    return {part: " ".join(held) for part, held in found.items()}


def parse_address(text: Column, model: AddressModel) -> Column:
    """Struct of the four parts of an address column; NULL where the model finds none."""

    @F.pandas_udf(", ".join(f"{p} string" for p in PARTS))
    def parsed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([split_address(t, model) if t is not None else {} for t in texts], columns=PARTS, dtype=object)

    return parsed(text)
