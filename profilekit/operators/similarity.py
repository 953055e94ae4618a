"""Near-duplicate pairs by edit distance, without comparing all pairs in a large block.

In a small block every two strings are compared, which takes less work than any index. For
large blocks: two strings within Levenshtein distance k share a string obtainable from each by at
most k deletions (each substitution deletes from both sides, each insertion or deletion
from one). Joining on (block, deletion variant) therefore finds every pair within
distance k, while strings that share no variant are never compared. Rows with the same
string take part once; they are only multiplied into the pairs that are returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct strings up to which a block is compared pair by pair.
SMALL_BLOCK = 200

_ONE_DELETION = "transform(sequence(1, length({s})), i -> concat(substr({s}, 1, i - 1), substr({s}, i + 1)))"


def deletion_variants(col: str) -> Column:
    """The string itself and every string made by deleting one or two code points."""
    d1 = _ONE_DELETION.format(s=col)
    d2 = (
        f"flatten(transform({d1}, v -> if(length(v) = 0, cast(array() AS array<string>), "
        f"{_ONE_DELETION.format(s='v')})))"
    )
    return F.expr(
        f"if(length({col}) = 0, array({col}), array_distinct(concat(array({col}), {d1}, {d2})))"
    )


def _two_keys(strings: DataFrame, on: list[str]) -> DataFrame:
    """Every two different keys that agree in the columns ``on``, the smaller one first."""
    both = strings.withColumnRenamed("_key", "_ka").join(strings.withColumnRenamed("_key", "_kb"), on)
    return both.where(F.col("_ka") < F.col("_kb")).select("_blk", "_ka", "_kb")


def near_duplicate_pairs(df: DataFrame, id_col: str, block: str, key: str, max_distance: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` with ``a < b``, equal ``block`` and Levenshtein(key) <= ``max_distance``.

    Supports ``max_distance`` up to 2, the depth of the generated deletion variants.
    """
    if max_distance > 2:
        raise ValueError("deletion variants cover distances up to 2")
    holders = df.select(F.col(id_col).alias("_id"), F.col(block).alias("_blk"), F.col(key).alias("_key"))
    names = holders.groupBy("_blk", "_key").agg(F.count(F.lit(1)).alias("_holders"))
    sizes = names.groupBy("_blk").agg(F.count(F.lit(1)).alias("_names")).where(F.col("_names") > 1)
    sized = names.join(sizes, "_blk")
    small = sized.where(F.col("_names") <= SMALL_BLOCK).select("_blk", "_key")
    large = sized.where(F.col("_names") > SMALL_BLOCK).select("_blk", "_key", F.explode(deletion_variants("_key")).alias("_variant"))
    # Variants are many times larger than the names that Spark estimates their size from, so
    # without the hint it may send them all through the driver as a broadcast.
    candidates = _two_keys(small, ["_blk"]).unionByName(_two_keys(large.hint("merge"), ["_blk", "_variant"]).distinct())
    near = candidates.withColumn("distance", F.levenshtein("_ka", "_kb", max_distance)).where(F.col("distance") >= 0)
    shared = names.where(F.col("_holders") >= 2).select(
        "_blk", F.col("_key").alias("_ka"), F.col("_key").alias("_kb"), F.lit(0).alias("distance"))
    first = holders.select("_blk", F.col("_key").alias("_ka"), F.col("_id").alias("_a"))
    second = holders.select("_blk", F.col("_key").alias("_kb"), F.col("_id").alias("_b"))
    pairs = near.unionByName(shared).join(first, ["_blk", "_ka"]).join(second, ["_blk", "_kb"])
    return pairs.where((F.col("_a") < F.col("_b")) | ((F.col("_ka") != F.col("_kb")) & (F.col("_a") != F.col("_b")))).select(
        F.least("_a", "_b").alias("user_a"), F.greatest("_a", "_b").alias("user_b"), F.col("distance").cast("int"))
