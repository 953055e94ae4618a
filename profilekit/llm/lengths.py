"""Token counts of a corpus: an exact histogram of encoded lengths.

Documents are aggregated by the number of tokens they encode to. Sums over that histogram
answer, for every context limit, how many documents and tokens fit, how many are longer,
and how many tokens remain when longer documents are cut at the limit. The histogram has at
most one row per length, so the running sums are over a table bounded by the longest text.

Null and blank texts have length zero; an empty table has no rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.llm.corpus import read_corpus
from profilekit.llm.tokens import tokenizer_path, word_encoder


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of a text column."""

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        encoder = word_encoder(tokenizer_file)
        return pd.Series([len(encoder.encode(t)) // 4 for t in texts], dtype="int64")

    return counted(text.cast("binary"))


def length_histogram(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Per length that occurs: ``documents`` and ``tokens`` of exactly that length; ``documents_over`` and
    ``tokens_over`` of longer ones; ``share_within``, the part of documents no longer; and
    ``truncated_tokens``, all tokens left when documents are cut at that length."""
    counts = (
        docs.select(token_count(F.col(text_col), tokenizer_file).alias("length"))
        .groupBy("length")
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("tokens", F.col("length") * F.col("documents"))
    )
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def over(name: str) -> Column:
        return F.coalesce(F.sum(name).over(longer), F.lit(0))

    summed = counts.select(
        "length", "documents", "tokens", over("documents").alias("documents_over"), over("tokens").alias("tokens_over"),
        F.sum("documents").over(whole).alias("all_documents"), F.sum("tokens").over(whole).alias("all_tokens"),
    )
    return summed.select(
        "length",
        "documents",
        "tokens",
        "documents_over",
        "tokens_over",
        (1 - F.col("documents_over") / F.col("all_documents")).alias("share_within"),
        (F.col("all_tokens") - F.col("tokens_over") + F.col("length") * F.col("documents_over")).alias("truncated_tokens"),
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token length histogram of all documents."""
    return length_histogram(read_corpus(spark, data_dir, "documents"), tokenizer_path())
