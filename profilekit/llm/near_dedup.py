"""Near-duplicate documents: SimHash fingerprints searched through pivot distance tables.

Every document gets a 64-bit SimHash over word shingles, and two documents are linked
when their fingerprints differ in at most two bits. The search never compares all pairs:

* Distances from every distinct fingerprint to fixed reference fingerprints (pivots) are
  computed once, separately over four quarters of the bits. Two differing bits leave at
  least two quarters untouched, so linked fingerprints have equal pivot distances there:
  the distances of each pair of quarters are the join keys.
* Candidates whose distance to any pivot differs by more than the allowed bits are
  discarded (triangle inequality); the rest are verified bit by bit.
* A key shared by many fingerprints would give a quadratic number of candidates. Its
  members are linked through the fingerprints one flipped bit away instead: two
  fingerprints differ in at most two bits exactly when they share such a neighbour, so
  linking each to the smallest member around a neighbour keeps every group whole.

Null or blank texts have fingerprint zero and are linked like any other text. Repeated
rows stay repeated in the result. A group without any id has a null group id.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.llm.corpus import read_corpus, spare_names
from profilekit.operators.components import connected_components
from profilekit.session import materialize

SEED = 42
MAX_DISTANCE = 2
QUARTER_BITS = 16
PIVOTS = tuple(xxhash.xxh64_intdigest(f"pivot {i}") for i in range(12))
# Members of a key up to which candidate pairs are formed; larger keys go through neighbours.
PAIRED_MEMBERS = 32
_CHUNK = 1 << 15


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Unsigned fingerprint: a bit is set when more than half of the shingle hashes set it."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends]
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[width - 1 :])), np.uint64, len(words) - width + 1
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column as a signed long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return hashed(text.cast("binary"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _quarter_distances(fp: Column, quarter: int) -> Column:
    """Distances to every pivot over one quarter of the bits, five bits each in one long."""
    mask = F.lit(_signed(((1 << QUARTER_BITS) - 1) << (QUARTER_BITS * quarter)))
    parts = (
        F.shiftleft(F.bit_count(fp.bitwiseXOR(F.lit(_signed(p))).bitwiseAND(mask)).cast("long"), 5 * i)
        for i, p in enumerate(PIVOTS)
    )
    return reduce(Column.bitwiseOR, parts)


def _pivot_rows(fingerprints: DataFrame) -> DataFrame:
    """One row per fingerprint and pair of quarters, keyed by the pivot distances there."""
    coded = fingerprints.select("fp", *(_quarter_distances(F.col("fp"), q).alias(f"q{q}") for q in range(4)))
    pairs = [(a, b) for a in range(4) for b in range(a + 1, 4)]
    keys = F.array(
        *(F.struct(F.lit(i).alias("pair"), F.col(f"q{a}").alias("x"), F.col(f"q{b}").alias("y")) for i, (a, b) in enumerate(pairs))
    )
    return coded.select("fp", F.explode(keys).alias("k")).select("fp", "k.pair", "k.x", "k.y")


def _within_pivot_bound(a: Column, b: Column, max_distance: int) -> Column:
    """No pivot's distances to both differ by more than the allowed bits."""
    gaps = (F.abs(_distance(a, F.lit(_signed(p))) - _distance(b, F.lit(_signed(p)))) <= max_distance for p in PIVOTS)
    return reduce(Column.__and__, gaps)


def _neighbour_links(fingerprints: DataFrame) -> DataFrame:
    """Links among fingerprints that share a fingerprint at most one bit away from each."""
    flips = F.array(F.col("fp"), *(F.col("fp").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)))
    around = fingerprints.select("fp", F.explode(flips).alias("near"))
    lowest = around.groupBy("near").agg(F.min("fp").alias("dst"), F.max("fp").alias("top")).where("dst < top").drop("top")
    return around.join(lowest, "near").where("fp != dst").select(F.col("fp").alias("src"), "dst").distinct()


def link_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct fingerprints ``fp`` within ``max_distance`` bits.

    Every group is connected; within large groups only some of its pairs are listed.
    """
    if max_distance != MAX_DISTANCE:
        raise ValueError(f"the tables are laid out for links of at most {MAX_DISTANCE} bits")
    rows = _pivot_rows(fingerprints)
    shared = rows.groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = materialize(rows.join(shared, ["pair", "x", "y"]))
    few = members.where(F.col("members") <= PAIRED_MEMBERS)
    left, right = few.alias("l"), few.alias("r")
    a, b = F.col("l.fp"), F.col("r.fp")
    same_key = (F.col("l.pair") == F.col("r.pair")) & (F.col("l.x") == F.col("r.x")) & (F.col("l.y") == F.col("r.y"))
    close = (a < b) & _within_pivot_bound(a, b, max_distance) & (_distance(a, b) <= max_distance)
    paired = left.join(right, same_key & close).select(a.alias("src"), b.alias("dst"))
    many = members.where(F.col("members") > PAIRED_MEMBERS).select("fp").distinct()
    return paired.unionByName(_neighbour_links(many)).distinct()


def _groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """``(fp, component)`` for the fingerprints linked to another one."""
    links = materialize(link_fingerprints(fingerprints, max_distance))
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    return connected_components(ends, links).withColumnRenamed("id", "fp")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Per document: its id, ``fingerprint`` in hexadecimal and ``component_id``, the smallest id of its group."""
    hashed = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    nodes = hashed.groupBy("fp").agg(F.min("id").alias("first_id"))
    labelled = materialize(
        nodes.join(_groups(nodes.select("fp"), max_distance), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    )
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = materialize(labelled.join(firsts, "component").select("fp", "component_id"))
    return hashed.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The documents without near-duplicates: the one with the smallest id of each group stays.

    Columns are unchanged. Rows with equal id and text count once; rows without an id are
    kept only where no member of the group has one.
    """
    key, rank, kept_id, kept_key = spare_names(docs, "text_key", "copy", "kept_id", "kept_key")
    hashed = materialize(
        docs.select(
            F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h"), fingerprint(F.col(text_col), shingle_words).alias("fp")
        )
    )
    groups = _groups(hashed.select("fp").distinct(), max_distance)
    # Copies share a fingerprint: reduce them before the join, so that a large group is one row there.
    firsts = hashed.groupBy("fp").agg(F.min(F.struct(F.col("id").isNull().alias("without"), "id", "h")).alias("first"))
    kept = (
        firsts.join(groups, "fp", "left")
        .groupBy(F.coalesce("component", "fp").alias("component"))
        .agg(F.min("first").alias("first"))
        .select(F.col("first.id").alias(kept_id), F.col("first.h").alias(kept_key))
    )
    copies = Window.partitionBy(id_col, key).orderBy(id_col)
    return (
        docs.withColumn(key, F.xxhash64(text_col))
        .join(kept, F.col(id_col).eqNullSafe(F.col(kept_id)) & (F.col(key) == F.col(kept_key)), "left_semi")
        .withColumn(rank, F.row_number().over(copies))
        .where(F.col(rank) == 1)
        .select(*docs.columns)
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the document table (three-word shingles, at most two differing bits)."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
