"""Conversations rebuilt from the quotes inside mails or forum posts.

A reply repeats the message it answers behind ``>``, and that message's own quotes behind
``>>``. Each message is split into its own text and the passages quoted per level. The
normalised own text, together with what it quotes itself, identifies a message; the same
two hashes taken one level deeper in a reply identify the message it answers. A reply
whose deeper quotes were cut off is matched by the quoted text alone. One that quotes only a
part is matched by the hashes of its quoted sentences, alone and in pairs: the message that
has most of them is the parent, if that is at least half of the quote. Joining the hashes
gives each reply its parent, and following parents gives the conversation.

The result has one row per message: ``thread_id`` (first message), ``parent_id``,
``depth`` (replies before it, the order within a conversation) and ``text`` without quotes.
Of several messages with the same text the last one before the reply, by id, is the parent,
so a reply to a copied message stays in its own conversation. A message without known parent, a null text
or a blank one starts a conversation; rows without an id have no thread.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilekit.session import materialize

# Quote levels told apart; all deeper ones count as one, so a row of marks costs no memory.
MAX_LEVEL = 3
_MARKS = re.compile(r"^[ \t]*((?:>[ \t]?)*)")
# Lines such as "On 3 May, Ann wrote:" introduce a quote and are not part of the message.
_INTRODUCTION = re.compile(r"^(?=.{1,200}$)(?:On|Am|Le|El)\b.*(?:wrote|schrieb|écrit|escribió)\s*:\s*$")


_SENTENCE_GAP = re.compile(r"(?<=[.!?…])\s+|\n\s*\n")


def _level_lines(text: str | None) -> list[list[str]]:
    """Lines of the own text and of each quote level, with a blank one where another level lies between."""
    levels: list[list[str]] = [[]]
    lines = (text or "").split("\n")
    last = 0
    for i, line in enumerate(lines):
        marks = _MARKS.match(line)
        depth = min(marks[1].count(">"), MAX_LEVEL)
        while len(levels) <= depth:
            levels.append([])
        if depth != last:
            levels[depth].append("")
            last = depth
        rest = line[marks.end() :]
        quoted_next = i + 1 < len(lines) and _MARKS.match(lines[i + 1])[1].count(">") > depth
        if not (quoted_next and _INTRODUCTION.match(rest)):
            levels[depth].append(rest)
    return levels


def quote_levels(text: str | None) -> list[str]:
    """The own text and the passages quoted per level, each with single spaces."""
    return [" ".join(" ".join(level).split()) for level in _level_lines(text)]


def passage_sizes(lines: list[str]) -> dict[int, int]:
    """Length of each sentence and each pair of neighbours, by hash."""
    sentences = [" ".join(s.lower().split()) for s in _SENTENCE_GAP.split("\n".join(lines)) if s.strip()]
    passages = sentences + [f"{a}\n{b}" for a, b in zip(sentences, sentences[1:])]
    return {int.from_bytes(hashlib.blake2b(p.encode("utf-8", "replace"), digest_size=8).digest(), signed=True): len(p) for p in passages}


def own_text(text: str | None) -> str:
    """The message without quotes, its line breaks kept."""
    lines = (text or "").split("\n")
    kept = [
        line
        for i, line in enumerate(lines)
        if not _MARKS.match(line)[1]
        and not (i + 1 < len(lines) and _MARKS.match(lines[i + 1])[1] and _INTRODUCTION.match(line))
    ]
    return "\n".join(kept).strip()


def _key(*passages: str) -> str | None:
    """Hash of normalised passages; null where one is empty."""
    return hashlib.sha256("\n".join(passages).lower().encode("utf-8", "replace")).hexdigest() if all(passages) else None


def parse_quotes(text: Column) -> Column:
    """Struct of the own text and the hashes that identify a message and the one it answers."""

    @F.pandas_udf(
        "text string, own string, own_pair string, quoted string, quoted_pair string, "
        "own_passages array<long>, quoted_passages array<long>, quoted_sizes array<long>"
    )
    def parsed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            levels = _level_lines(t)
            own, first, second = ([" ".join(" ".join(level).split()) for level in levels] + ["", ""])[:3]
            quoted = passage_sizes(levels[1]) if first else {}
            keys = _key(own), _key(own, first), _key(first), _key(first, second)
            rows.append((own_text(t), *keys, list(passage_sizes(levels[0])), list(quoted), list(quoted.values())))
        names = ["text", "own", "own_pair", "quoted", "quoted_pair", "own_passages", "quoted_passages", "quoted_sizes"]
        return pd.DataFrame(rows, columns=names)

    return parsed(text)


def _nearest_earlier(replies: DataFrame, originals: DataFrame) -> DataFrame:
    """The replies with ``parent``: the last original of the same ``key`` with a smaller ``id``, if any.

    Rows are searched in ranges of key and id, and each range is told the last original of
    those before it. A text that many messages share is thus spread over several ranges.
    """
    carried = [c for c in replies.columns if c not in ("key", "id")]
    both = replies.withColumn("original", F.lit(False)).unionByName(
        originals.select("key", "id", F.lit(True).alias("original")), allowMissingColumns=True
    )
    ranged = materialize(both.repartitionByRange("key", "id").withColumn("range", F.spark_partition_id()))
    original = F.when(F.col("original"), F.col("id"))
    # A message sorts as a reply before it sorts as an original, so it never answers itself.
    before = Window.partitionBy("key", "range").orderBy("id", "original").rowsBetween(Window.unboundedPreceding, -1)
    ranges_before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = ranged.groupBy("key", "range").agg(F.max(original).alias("last"))
    last = last.select("key", "range", F.max("last").over(ranges_before).alias("carried")).where("carried IS NOT NULL")
    return (
        ranged.withColumn("parent", F.max(original).over(before))
        .where("NOT original")
        .join(last, ["key", "range"], "left")
        .select("key", "id", *carried, F.coalesce("parent", "carried").alias("parent"))
    )


def _parents(parsed: DataFrame) -> DataFrame:
    """``(id, parent)`` of the replies whose quote is found, the fuller match first."""

    def keyed(whole: str, pair: str) -> DataFrame:
        keys = F.array(*(F.struct(F.lit(fullness).alias("fullness"), F.col(c).alias("key")) for fullness, c in enumerate((whole, pair))))
        return parsed.select("id", F.inline(keys)).where("key IS NOT NULL")

    found = _nearest_earlier(keyed("quoted", "quoted_pair"), keyed("own", "own_pair")).where("parent IS NOT NULL")
    whole = materialize(found.groupBy("id").agg(F.max(F.struct("fullness", "parent"))["parent"].alias("parent")))
    return whole.unionByName(_parents_by_passages(parsed, parsed.join(whole, "id", "left_anti")))


def _parents_by_passages(parsed: DataFrame, replies: DataFrame) -> DataFrame:
    """``(id, parent)`` of the replies of which at least half the quote is found in one message."""
    passages = F.arrays_zip(F.col("quoted_passages").alias("key"), F.col("quoted_sizes").alias("size"))
    total = F.aggregate("quoted_sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("total")
    asked = replies.select("id", total, F.inline(passages)).distinct()
    held = parsed.select("id", F.explode("own_passages").alias("key")).join(asked.select("key").distinct(), "key", "left_semi")
    found = _nearest_earlier(asked, held).where("parent IS NOT NULL")
    shared = found.groupBy("id", "total", "parent").agg(F.sum("size").alias("shared")).where("2 * shared >= total")
    return shared.groupBy("id").agg(F.max(F.struct("shared", "parent"))["parent"].alias("parent"))


def _first_messages(parents: DataFrame) -> DataFrame:
    """``(id, top, depth)``: the first message above every reply and the replies between.

    Each round doubles how far up the replies look that have not reached a first message;
    the others are left alone, so one long conversation costs no work on the short ones.
    """
    answered = parents.select(F.col("id").alias("parent"), F.lit(False).alias("first"))
    reach = materialize(
        parents.join(answered, "parent", "left").select(
            "id", F.col("parent").alias("top"), F.lit(1).cast("long").alias("depth"), F.coalesce("first", F.lit(True)).alias("first")
        )
    )
    while not (looking := reach.where("NOT first")).isEmpty():
        above = reach.select(F.col("id").alias("via"), F.col("top").alias("higher"), F.col("depth").alias("more"), F.col("first").alias("done"))
        stepped = looking.join(above, F.col("top") == F.col("via")).select(
            "id", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("done").alias("first")
        )
        reach = materialize(reach.where("first").unionByName(stepped))
    return reach.drop("first")


def link_quotes(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Conversations of the messages, one row per message."""
    parsed = materialize(messages.select(F.col(id_col).alias("id"), parse_quotes(F.col(text_col)).alias("m")).select("id", "m.*"))
    parents = materialize(_parents(parsed.where("id IS NOT NULL")))
    reach = _first_messages(parents)
    return (
        parsed.select("id", "text")
        .join(parents, "id", "left")
        .join(reach, "id", "left")
        .select(
            F.coalesce("top", "id").alias("thread_id"),
            F.col("id").alias(id_col),
            F.col("parent").alias("parent_id"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "text",
        )
    )
