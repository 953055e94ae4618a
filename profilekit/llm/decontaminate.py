"""Benchmark decontamination: documents streamed through a suffix automaton of test items.

The words of all test items form one generalised suffix automaton: a state stands for the
word sequences that end at the same places of the items. Reading a document word by word,
the automaton tracks the longest run of its last words that occurs in any item, in time
proportional to the document. States that complete a window (``window`` consecutive item
words, or a whole item with fewer) are marked, so every occurrence of every window is seen.

Words are runs of letters and digits (and everything beyond ASCII) after lower-casing
A-Z. Null and blank texts have no words, so such items have no windows and such documents
are clean. Items without an id count under an empty name; repeated items count once.

Test items are few, yet their size is checked: they are dealt into automata of about
``AUTOMATON_WORDS`` words, and a task reads ``TEXT_BYTES`` of documents with one automaton
before it builds the next, so building costs little beside reading. Up to
``MAX_BROADCAST_BYTES`` the items are broadcast; beyond, each task reads the part it needs
from a table in the shared work folder.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.corpus import read_corpus, spare_names
from profilekit.session import fresh_path

WINDOW = 13
MAX_SHARE = 0.05
AUTOMATON_WORDS = 250_000
TEXT_BYTES = 64 << 20
MAX_BROADCAST_BYTES = 256 << 20
_WORD_BYTES = bytes([*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)])
_TO_WORDS = bytes(c if c in _WORD_BYTES else 32 for c in bytes(range(256)).lower())
_WORD = re.compile(b"[0-9A-Za-z\x80-\xff]+")

Items = tuple[tuple[str, bytes], ...]


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_WORDS).split()


class SuffixAutomaton:
    """Generalised suffix automaton over the words of several items, with their windows marked."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        texts = {name_text: words_of(name_text[1]) for name_text in dict.fromkeys(items)}
        for words in texts.values():
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: list[dict[int, set[str]] | None] = [None] * len(self.next)
        for (name, _), words in texts.items():
            self._mark(name, words, min(window, len(words)))
        # The nearest marked state along the suffix links, or -1.
        self.marked = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.marked[state] = state if self.windows[state] else self.marked[self.link[state]]

    def _add(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Separate the short sequences of ``target`` that are reached from ``state``."""
        short = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = short
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._split(last, word, target)
        return new

    def _mark(self, name: str, words: list[bytes], size: int) -> None:
        """Mark the state of every window of one item."""
        if not size:
            return
        for state, length, _ in self._walk(words):
            if length >= size:
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if self.windows[state] is None:
                    self.windows[state] = {}
                self.windows[state].setdefault(size, set()).add(name)

    def _walk(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Per word: the state, the longest match ending there, and its position."""
        follow, link, lengths = self.next, self.link, self.length
        state = length = 0
        for at, word in enumerate(words):
            to = follow[state].get(word)
            if to is None:
                while state and word not in follow[state]:
                    state = link[state]
                length = lengths[state]
                to = follow[state].get(word)
                if to is None:
                    continue
            state = to
            length += 1
            yield state, length, at

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Occurrences of windows as word ranges (end exclusive), and the items they belong to."""
        ranges, names = [], set()
        marked, lengths = self.marked, self.length
        for state, length, at in self._walk(words):
            hit = marked[state]
            while hit > 0:
                for size, owners in self.windows[hit].items():
                    if size <= length:
                        ranges.append((at + 1 - size, at + 1))
                        names |= owners
                hit = marked[self.link[hit]]
        return ranges, names


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


@lru_cache(maxsize=1)
def _automaton(items: Items, window: int) -> SuffixAutomaton:
    return SuffixAutomaton(items, window)


def _parts(items: DataFrame, id_col: str, text_col: str) -> tuple[int, Callable[[int], Items]]:
    """The number of parts that the items are dealt into, and a function that gives tasks one part."""
    spark = items.sparkSession
    named = items.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"), F.col(text_col).cast("binary").alias("text")
    ).where("text is not null").distinct()
    words = F.regexp_count(F.col("text").cast("string"), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    size, total = named.agg(F.sum(F.length("text")), F.sum(words)).first()
    count = int((total or 0) // AUTOMATON_WORDS) + 1
    dealt = named.withColumn("part", F.pmod(F.xxhash64("name", "text"), F.lit(count)).cast("int"))
    if (size or 0) <= MAX_BROADCAST_BYTES:
        parts: list[list[tuple[str, bytes]]] = [[] for _ in range(count)]
        for row in dealt.toLocalIterator():
            parts[row["part"]].append((row["name"], bytes(row["text"])))
        shared = spark.sparkContext.broadcast([tuple(sorted(p)) for p in parts])
        return count, lambda part: shared.value[part]

    path = fresh_path(spark, "test-items")
    dealt.repartition("part").write.partitionBy("part").parquet(path)

    def load(part: int) -> Items:
        files, base = fs.FileSystem.from_uri(path)
        if files.get_file_info(f"{base}/part={part}").type == fs.FileType.NotFound:
            return ()
        rows = pq.read_table(f"{base}/part={part}", filesystem=files, columns=["name", "text"], partitioning=None)
        return tuple(sorted(zip(rows["name"].to_pylist(), rows["text"].to_pylist())))

    return count, load


def _gathered(batches: Iterable[pd.Series], size: int) -> Iterator[pd.Series]:
    """Consecutive batches of texts joined until they hold ``size`` bytes."""
    held, room = [], size
    for texts in batches:
        held.append(texts)
        room -= sum(len(t) for t in texts if t is not None)
        if room <= 0:
            yield pd.concat(held, ignore_index=True)
            held, room = [], size
    if held:
        yield pd.concat(held, ignore_index=True)


def find_overlap(text: Column, items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> Column:
    """Struct of ``n_words``, matched word ranges ``spans`` (end exclusive) and matched ``items`` in string order."""
    count, load = _parts(items, id_col, text_col)
    text_bytes = TEXT_BYTES if count > 1 else 0

    @F.pandas_udf("n_words long, spans array<struct<start: long, end: long>>, items array<string>")
    def overlap(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        order = range(count)
        for texts in _gathered(batches, text_bytes):
            ranges: list[list[tuple[int, int]]] = [[] for _ in texts]
            names: list[set[str]] = [set() for _ in texts]
            counts = [0] * len(texts)
            for part in order:
                automaton = _automaton(load(part), window)
                for i, t in enumerate(texts):
                    words = words_of(t)
                    counts[i] = len(words)
                    found, owners = automaton.matches(words)
                    ranges[i] = merged([*ranges[i], *found]) if found else ranges[i]
                    names[i] |= owners
            order = order[::-1]  # the next texts start with the automaton at hand
            spans = [[{"start": a, "end": b} for a, b in r] for r in ranges]
            yield pd.DataFrame({"n_words": counts, "spans": spans, "items": [sorted(x) for x in names]})

    return overlap(text.cast("binary"))


def hit_words(found: Column) -> Column:
    """Words inside any match."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def cut_spans(text: Column, spans: Column) -> Column:
    """The text without the given word ranges (markup between the words of a range goes with it)."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        out = []
        for t, r in zip(texts, ranges):
            if t is not None and r is not None and len(r):
                at = [m.span() for m in _WORD.finditer(t)]
                for s in reversed(r):
                    t = t[: at[s["start"]][0]] + t[at[s["end"] - 1][1] :]
            out.append(None if t is None else t.decode("utf-8", "replace"))
        return pd.Series(out, dtype=object)

    return cut(text.cast("binary"), spans)


def remove_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    window: int = WINDOW,
    max_share: float = MAX_SHARE,
    max_span: int | None = None,
) -> DataFrame:
    """Drop documents with at least ``max_share`` of their words inside matches.

    With ``max_span``, matched spans of more words than that are also cut from the
    documents that stay. Columns and all other texts are unchanged.
    """
    (found,) = spare_names(docs, "overlap")
    checked = docs.withColumn(found, find_overlap(F.col(text_col), items, window=window))
    hits = hit_words(F.col(found))
    kept = checked.where((hits == 0) | (hits < max_share * F.col(found)["n_words"]))
    if max_span is not None:
        long_spans = F.filter(F.col(found)["spans"], lambda s: s["end"] - s["start"] > max_span)
        kept = kept.withColumn(text_col, F.when(F.size(long_spans) > 0, cut_spans(F.col(text_col), long_spans)).otherwise(F.col(text_col)))
    return kept.select(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items."""
    docs = read_corpus(spark, data_dir, "documents")
    found = F.col("found")
    measured = docs.select("doc_id", find_overlap(F.col("text"), read_corpus(spark, data_dir, "benchmark")).alias("found")).select(
        "doc_id", found["n_words"].alias("n_words"), hit_words(found).alias("n_hit"), found["items"].alias("items")
    )
    return measured.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
