"""Packing documents into training sequences by concatenating and cutting.

All documents form one stream of token ids, cut into sequences of fixed length, so only
the last sequence needs padding. The stream is never put together in one place: a first
pass encodes each partition and keeps running totals inside it, the totals of all
partitions (one row each) are summed into global offsets, and each document's place in the
stream then tells by itself which sequences it reaches. A document that crosses a sequence
boundary gets one piece on either side.

Null and blank texts consist of the end token alone. Repeated rows are packed repeatedly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.llm.corpus import read_corpus
from profilekit.llm.tokens import tokenizer_path, word_encoder
from profilekit.session import materialize

SEQUENCE_TOKENS = 2048
END_TOKEN = 1


def _encode(docs: DataFrame, id_col: str, text_col: str, path: str, end_token: int) -> DataFrame:
    """Ids of every document, with its partition and the tokens before it there."""
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_token], "<u4").tobytes()

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, before = word_encoder(path), TaskContext.get().partitionId(), 0
        for frame in frames:
            ids = [encoder.encode(t) + end for t in frame["text"]]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            ends = before + np.cumsum(sizes)
            yield pd.DataFrame({"id": frame["id"], "part": part, "before": ends - sizes, "doc_tokens": sizes, "ids": ids})
            before = int(ends[-1]) if len(ends) else before

    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = texts.mapInPandas(encoded, "id string, part int, before long, doc_tokens long, ids binary")
    return rows.withColumn("id", F.col("id").cast(id_type))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """One row per piece of a document: where it starts and how long it is, its ``ids``
    (little-endian unsigned 32-bit), and its place ``sequence_id``, ``offset``."""
    encoded = materialize(_encode(docs, id_col, text_col, tokenizer_file, end_token))
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))
    placed = encoded.join(F.broadcast(offsets), "part").withColumn("at", F.col("part_start") + F.col("before"))
    at, size = F.col("at"), F.col("doc_tokens")

    def piece(sequence):
        start = F.greatest(sequence * sequence_tokens - at, F.lit(0))
        length = F.least((sequence + 1) * sequence_tokens - at, size) - start
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (at + start - sequence * sequence_tokens).alias("offset"),
        )

    reached = F.sequence(F.floor(at / sequence_tokens), F.floor((at + size - 1) / sequence_tokens))
    return placed.select(F.col("id").alias(id_col), "doc_tokens", F.explode(F.transform(reached, piece)).alias("p")).select(
        id_col, "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens, their ids as checksums."""
    pieces = pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
