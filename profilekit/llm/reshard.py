"""Resharding by minimum-cost flow: equal shard sizes with the fewest bytes moved.

Documents lie in old shards of uneven size and are to fill new shards of given capacity.
Bytes that stay in the shard of the same number cost nothing, every moved byte costs one,
and the cheapest flow from old sizes to new capacities says how much each old shard sends
where. The flow is carried out in blocks: the documents of an old shard are dealt by hash
into ``BLOCKS`` blocks, and whole blocks are moved, largest first. Only the table of blocks
(at most old shards x ``BLOCKS`` rows) reaches the driver, whatever the number of documents.
Then the shards that gain or lose documents are written anew; the others keep their files.

A null text has no bytes. Repeated rows are placed repeatedly, side by side. An empty table
gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.llm.corpus import read_corpus, spare_names
from profilekit.session import fresh_path, materialize

SHARDS = 40
OLD_SHARDS = 32
BLOCKS = 1024
ROW_BYTES = 16


def cheapest_flow(supplies: list[int], capacities: list[int]) -> list[dict[int, int]]:
    """Bytes that each old shard sends to each new one, moving as few as possible.

    No flow keeps more of a shard in place than fits there, and every move costs the same. So
    keeping all that fits and sending the surplus wherever there is room is a cheapest flow.
    """
    flow = [{i: min(n, capacities[i])} if i < len(capacities) else {} for i, n in enumerate(supplies)]
    room = [n - flow[j].get(j, 0) if j < len(flow) else n for j, n in enumerate(capacities)]
    j = 0
    for sent, left in zip(flow, supplies):
        left -= sum(sent.values())
        while left:
            while j < len(room) and not room[j]:
                j += 1
            if j == len(room):
                raise ValueError("the new shards cannot hold all bytes")
            amount = min(left, room[j])
            sent[j] = sent.get(j, 0) + amount
            room[j] -= amount
            left -= amount
    return [{j: n for j, n in sent.items() if n} for sent in flow]


@dataclass(frozen=True)
class Block:
    """Documents of one old shard that move together."""

    old_shard: int
    block: int
    bytes: int
    rows: int


def place_blocks(blocks: list[Block], capacities: list[int]) -> list[tuple[int, int, int, int]]:
    """``(old_shard, block, shard, first slot)`` for every block, following the cheapest flow."""
    supplies = [0] * (max((b.old_shard for b in blocks), default=-1) + 1)
    for b in blocks:
        supplies[b.old_shard] += b.bytes
    open_flow = cheapest_flow(supplies, capacities)
    room, rows, placed = list(capacities), [0] * len(capacities), []
    for b in sorted(blocks, key=lambda b: (-b.bytes, b.old_shard, b.block)):
        ways = open_flow[b.old_shard]
        shard = max(ways, key=lambda j: (min(ways[j], room[j]), j == b.old_shard, -j))
        if room[shard] < b.bytes:  # what rounding to whole blocks leaves over goes where most room is
            shard = max(range(len(room)), key=lambda j: (room[j], j == b.old_shard, -j))
        if shard in ways:
            ways[shard] -= b.bytes
        placed.append((b.old_shard, b.block, shard, rows[shard]))
        room[shard] -= b.bytes
        rows[shard] += b.rows
    return placed


def size_of(text: Column) -> Column:
    """Stored bytes of a document."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _block(old_shard: Column, id_col: str, text_col: str) -> list[Column]:
    """The present shard of a document (null counts as 0) and its block there."""
    crc = F.crc32(F.coalesce(F.col(text_col), F.lit("")))
    return [F.coalesce(old_shard.cast("int"), F.lit(0)), F.pmod(F.xxhash64(F.col(id_col), crc), F.lit(BLOCKS)).cast("int")]


def plan_moves(sized: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per old shard and block its new ``shard`` and ``first_slot``, from rows with ``old_shard``, ``block`` and ``size``."""
    blocks = [Block(*r) for r in sized.groupBy("old_shard", "block").agg(F.sum("size"), F.count(F.lit(1))).collect()]
    total = sum(b.bytes for b in blocks)
    placed = place_blocks(blocks, [total // shards + (i < total % shards) for i in range(shards)])
    return sized.sparkSession.createDataFrame(placed, "old_shard int, block int, shard int, first_slot long")


def reshard(docs: DataFrame, old_shard: Column, shards: int = SHARDS, path: str | None = None, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Per document: its id, ``size``, ``text_crc32``, ``old_shard``, new ``shard`` and ``slot`` there.

    ``old_shard`` numbers the present shards from 0; their number must be bounded. With a
    ``path``, the affected shards are written there (see :func:`rewrite_affected`).
    """
    present, block = _block(old_shard, id_col, text_col)
    crc = F.crc32(F.coalesce(F.col(text_col), F.lit("")))
    dealt = materialize(docs.select(F.col(id_col).alias("id"), size_of(F.col(text_col)).alias("size"), crc.alias("text_crc32"),
                                    present.alias("old_shard"), block.alias("block")))
    plan = plan_moves(dealt, shards)
    if path:
        rewrite_affected(docs, old_shard, plan, path, id_col, text_col)
    inside = Window.partitionBy("old_shard", "block").orderBy("id", "text_crc32", "size")
    return (
        dealt.withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(plan), ["old_shard", "block"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "old_shard", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
    )


def affected_shards(plan: DataFrame) -> tuple[list[int], list[int]]:
    """Shards to write anew, since they gain or lose documents, and those left without any."""
    moves = {(r["old_shard"], r["shard"]) for r in plan.select("old_shard", "shard").distinct().collect()}
    touched, filled = {n for move in moves if move[0] != move[1] for n in move}, {new for _, new in moves}
    return sorted(touched & filled), sorted(touched - filled)


def rewrite_affected(docs: DataFrame, old_shard: Column, plan: DataFrame, path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> tuple[list[int], list[int]]:
    """Write the shards that gain or lose documents to ``path/shard=N``; return their numbers, and
    those of the shards that are empty now, whose files are no longer needed.

    All other shards keep their present files. Each row finds its new shard by its own old
    shard and block, so repeated rows are written once each. Large shards get several files.
    """
    written, emptied = affected_shards(plan)
    number, present, block = spare_names(docs, "shard", "present_shard", "present_block")
    moves = plan.where(F.col("shard").isin(written)).select(
        F.col("old_shard").alias(present), F.col("block").alias(block), F.col("shard").alias(number))
    here, part = _block(old_shard, id_col, text_col)
    placed = docs.withColumns({present: here, block: part}).join(F.broadcast(moves), [present, block])
    placed.select(*docs.columns, number).hint("rebalance", number).write.partitionBy(number).parquet(path)
    return written, emptied


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal size, starting from shards filled by source.

    The affected shards are written to a new folder of the shared work folder.
    """
    docs = read_corpus(spark, data_dir, "documents")
    by_source = F.pmod(F.xxhash64("source"), F.lit(OLD_SHARDS))
    return reshard(docs, by_source, path=fresh_path(spark, "shards")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard"
    )
