"""Mixing sources to target weights by entropy balancing.

Each source is to give a set number of words. Among all ways to get there, entropy balancing
takes the one whose rates (how often each document is used) stay closest to one, measured by
relative entropy. Its solution tilts the rates exponentially by document size, up to the
largest allowed number of copies:

    rate = min(most, exp(tilt * size / mean size of the source))

The tilts solve the convex dual problem. As every document belongs to one source, the dual's
second derivatives form a diagonal matrix, so one distributed Newton step improves all tilts
at once: an aggregate over (source, size) pairs, which count documents of equal size, so even
a source with a third of all rows adds few. Steps that leave the interval known to hold the
solution are replaced by its middle.

Rates become whole copies: the whole part for every document, and one more for those with the
smallest draw relative to the fraction. A draw depends on id and text only, so reruns agree.
The cut is searched per source until one more document would pass the target, and the gap then
takes the document that closes it best, if any does.

Null and blank texts have size zero; they stay in the mix once and add no words. A null source
is a source of its own. Rows equal in id and text are used equally often. An empty table gives
no rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.llm.corpus import read_corpus, spare_names
from profilekit.operators.numbering import dense_number
from profilekit.session import fresh_path
from profilekit.sources.files import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
TOLERANCE = 1e-9
_NEWTON_STEPS = 100
_SPLITS, _CUT_ROUNDS = 1024, 3


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Written and read again: cuts lineage, and small tables are then joined without a shuffle."""
    return stored(df, fresh_path(df.sparkSession, name))


def _draw(id_col: str, text_col: str) -> Column:
    """A number in (0, 1) that depends on id and text only."""
    bits = F.xxhash64(id_col, text_col).bitwiseAND(F.lit((1 << 52) - 1))
    return (bits + 0.5) / (1 << 52)


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
                       _draw(id_col, text_col).alias("draw"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """Words that each source gives: ``share`` of all words, split by ``weights``.

    The weights go to the sources in code-point order, null last, and repeat. No source gives
    more than ``most`` times its words; what it can't give goes to the others by weight.
    """
    if min(weights) <= 0 or not 0 <= share <= most:
        raise ValueError("weights must be positive and the share at most the number of copies")
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("texts"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("smallest"))
    ranked = dense_number(_saved(totals, "mix-totals"), [F.col("source").asc_nulls_last()], name="rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("rank") - 1, len(weights)) + 1).cast("int"))
    sources = _saved(ranked.withColumn("weight", weight).withColumn("most", most * F.col("source_size")), "mix-sources")
    budget, level, full = sources.select(share * F.sum("source_size")).first()[0] or 0.0, 0.0, -1
    while True:
        reached = F.col("most") <= level * F.col("weight")
        count, given, open_weight = sources.select(
            F.count_if(reached), F.sum(F.when(reached, F.col("most"))), F.sum(F.when(~reached, F.col("weight")))).first()
        if count == full or not open_weight:
            break
        full, level = count, (budget - (given or 0)) / open_weight
    target = F.when(F.col("most") <= level * F.col("weight"), F.col("most")).otherwise(level * F.col("weight"))
    return sources.select("source", "source_size", "texts", "smallest", target.cast("double").alias("target"))


def _scaled(size: Column) -> Column:
    return size * F.col("texts") / F.col("source_size")


def _rate(size: Column, most: int) -> Column:
    exponent = F.col("tilt") * _scaled(size)
    full = F.when(exponent >= math.log(most), float(most))
    return F.when(size == 0, 1.0).otherwise(F.coalesce(full, F.least(F.exp(exponent), F.lit(float(most)))))


def solve_tilts(cells: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``targets`` with each source's ``tilt``, by Newton steps over ``cells`` (source, size, documents)."""
    asked = F.col("target") / F.col("source_size")
    # At `high` the smallest document reaches the most copies; at `low` all rates lie below what is asked.
    edge = _scaled(F.col("smallest"))
    state = targets.withColumns({
        "low": F.when(asked < 1, F.log(asked) / edge).otherwise(0.0),
        "high": F.when(asked > 1, math.log(most) / edge).otherwise(0.0),
    }).withColumn("tilt", F.when(asked >= most, F.col("high")).otherwise(0.0))
    state = _saved(state.fillna(0.0, ["low", "high"]), "mix-tilts")
    columns, joined_source = state.columns, F.col("cell_source").eqNullSafe(F.col("source"))
    cells = cells.withColumnRenamed("source", "cell_source")
    for _ in range(_NEWTON_STEPS):
        words = F.col("documents") * F.col("size") * _rate(F.col("size"), most)
        below = F.col("tilt") * _scaled(F.col("size")) < math.log(most)
        sums = cells.join(state, joined_source).groupBy("cell_source").agg(
            F.sum(words).alias("words"), F.sum(F.when(below, words * _scaled(F.col("size")))).alias("slope"))
        seen = _saved(state.join(sums, joined_source, "left").drop("cell_source"), "mix-step")
        gap = F.abs(F.col("words") / F.col("target") - 1)
        if (seen.select(F.max(gap)).first()[0] or 0.0) <= TOLERANCE:
            break
        short = F.col("words") < F.col("target")
        seen = seen.withColumns({"low": F.when(short, F.col("tilt")).otherwise(F.col("low")),
                                 "high": F.when(short, F.col("high")).otherwise(F.col("tilt"))})
        newton = F.col("tilt") + F.log(F.col("target") / F.col("words")) * F.col("words") / F.col("slope")
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        tilt = F.when(gap <= TOLERANCE, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = seen.withColumn("tilt", F.coalesce(tilt, F.col("tilt"))).select(*columns)
    return state.drop("low", "high")


def _order(size: Column, draw: Column, most: int) -> Column:
    """Place in which documents get one more copy: in (0, 1], small for large fractions; 1 never does."""
    rate = _rate(size, most)
    return draw / (draw + (rate - F.floor(rate)))


def _copies(size: Column, draw: Column, most: int) -> Column:
    fills = F.coalesce((size == F.col("fill.size")) & (draw == F.col("fill.draw")), F.lit(False))
    more = ((_order(size, draw, most) < F.col("cut")) | fills) & (size > 0)
    return (F.floor(_rate(size, most)) + F.when(more, 1).otherwise(0)).cast("long")


def _find_cuts(sizes: DataFrame, tilts: DataFrame, most: int) -> DataFrame:
    """``tilts`` with the ``cut`` below which documents get one more copy, and the ``fill``, one
    more document if that comes nearer to what is then missing."""
    sizes = sizes.withColumnRenamed("source", "doc_source")
    same = F.col("doc_source").eqNullSafe(F.col("source"))
    size, order = F.col("size"), _order(F.col("size"), F.col("draw"), most)
    whole = sizes.join(tilts, same).groupBy("doc_source").agg(F.sum(F.floor(_rate(size, most)) * size).alias("whole"))
    state = tilts.join(whole, same, "left").drop("doc_source").select(
        *tilts.columns, (F.col("target") - F.coalesce("whole", F.lit(0))).alias("missing"), F.lit(0.0).alias("cut"))
    running = Window.partitionBy("doc_source").orderBy("split")
    for n in range(1, _CUT_ROUNDS + 1):
        width = float(_SPLITS) ** -n
        state = _saved(state, "mix-cuts")
        split = F.floor((order - F.col("cut")) / width)
        open_rows = sizes.join(state, same).where((size > 0) & (order < 1) & split.between(0, _SPLITS - 1))
        sums = open_rows.groupBy("doc_source", "missing", split.alias("split")).agg(F.sum("size").alias("words"))
        filled = sums.withColumn("through", F.sum("words").over(running)).where(F.col("through") <= F.col("missing"))
        # The next round looks into the first split that is too much as a whole.
        taken = filled.groupBy("doc_source").agg(F.max("through").alias("through"))
        over = sums.withColumn("through", F.sum("words").over(running)).where(F.col("through") > F.col("missing"))
        first = over.groupBy("doc_source").agg(F.min("split").alias("first"))
        joined = state.join(taken, same, "left").drop("doc_source").join(first, same, "left").drop("doc_source")
        state = joined.select(
            *tilts.columns, (F.col("missing") - F.coalesce("through", F.lit(0))).alias("missing"),
            F.least(F.col("cut") + F.coalesce("first", F.lit(_SPLITS)) * width, F.lit(1.0)).alias("cut"))
    state = _saved(state, "mix-cuts")
    fitting = sizes.join(state, same).where((size > 0) & (order < 1) & (order >= F.col("cut")) & (size < 2 * F.col("missing")))
    fill = fitting.groupBy("doc_source").agg(
        F.min_by(F.struct("size", "draw"), F.struct(F.abs(size - F.col("missing")), size, "draw")).alias("fill"))
    return _saved(state.join(fill, same, "left").drop("missing", "doc_source"), "mix-cuts")


def fit_mixture(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most: int = MOST_COPIES) -> DataFrame:
    """Per source its words, ``target``, ``tilt``, ``cut`` and ``fill``, from the sizes and draws of all documents."""
    cells = _saved(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")), "mix-cells")
    return _find_cuts(sizes, solve_tilts(cells, source_targets(sizes, weights, share, most), most), most)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: all columns of ``docs``, each row as often as the mix uses it."""
    sources = fit_mixture(_saved(_sized(docs, id_col, text_col, source_col), "mix-sizes"), weights, share, most)
    names = spare_names(docs, "size", "draw", "copy")
    sized = docs.select("*", F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias(names[0]),
                        _draw(id_col, text_col).alias(names[1]))
    held = sized.select(F.struct(*docs.columns).alias("row"), F.col(source_col).alias("doc_source"),
                        F.col(names[0]).alias("size"), F.col(names[1]).alias("draw"))
    used = held.join(sources, F.col("doc_source").eqNullSafe(F.col("source"))).withColumn(
        "copies", _copies(F.col("size"), F.col("draw"), most))
    return used.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with the target of its source."""
    sizes = _saved(_sized(read_corpus(spark, data_dir, "documents"), "doc_id", "text", "source"), "mix-sizes")
    sources = fit_mixture(sizes)
    copies = _copies(F.col("size"), F.col("draw"), MOST_COPIES)
    return sizes.withColumnRenamed("source", "doc_source").join(
        sources, F.col("doc_source").eqNullSafe(F.col("source"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (copies * F.col("size")).alias("taken"))
