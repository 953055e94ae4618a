"""Quality rules applied line by line before the document is judged.

Each line is tested for navigation (several short entries between separators, or one entry a
line, and no sentence), missing sentence ends (the text after its last sentence, unless that is
most of it, as in verse or in scripts without full stops), boilerplate (lines with several
phrases of site notices, or short ones with one and no sentence), odd punctuation (symbols in
place of text, shouting) and repetition (one word over and over, or a copy of an earlier
line). Headings and wrapped lines pass, since a sentence ends after them. Failing
lines are removed, and a document that loses more than ``MAX_LOST`` of its words is
rejected. A document is also rejected when it is short or mostly repeats itself.

Words are separated by ASCII white space and lines by line feeds. A null text has no words
and is rejected, like a blank one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.corpus import read_corpus

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_LOST = 0.5
SYMBOLS = b"#*$%&|<>"
BOILERPLATE_WORDS = 25
NOTICE_WORDS = 8
BOILERPLATE = re.compile(
    rb"cookie|all rights reserved|terms of (?:use|service)|privacy policy|enable javascript|sign up|subscribe|"
    rb"log ?in|click here|share (?:this|on)|follow us|read more|copyright|licen[sc]ed under|\blicen[sc]e\b",
    re.IGNORECASE,
)
# Marks with the quotes and brackets closed after them; those of scripts without spaces need none behind.
SENTENCE_END = re.compile("(?:[.!?…؟।։።][\"')\\]”’»]*(?!\\S)|[。！？။།។])")
SEPARATOR = re.compile(r"\s*[|>»›·•→]+\s*|\s+[/~–—-]+\s+|\t+")
ENTRY_WORDS, ENTRY_LETTERS = 4, 40
MENU_LINES = 4
SHOUTED_WORDS = 8
# Signs of an amount, such as $3, 5% or #1, are no symbols in place of text.
AMOUNT_SIGN = re.compile(rb"[$#](?=\d)|(?<=\d)%")
_SPACE = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))
_UPPER = bytes(range(65, 91))


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three words that occurs at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    size = len(numbers)
    if size < 2_000_000:
        windows = (ids[:-2] * size + ids[1:-1]) * size + ids[2:]
    else:  # number the pairs first, so that the product stays within 64 bits
        pairs = np.unique(ids[:-2] * size + ids[1:-1], return_inverse=True)[1]
        windows = pairs * size + ids[2:]
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(twice)] |= twice
    return int(inside.sum())


def is_navigation(line: str) -> bool:
    """Whether a line without sentence consists of three or more short entries between separators."""
    entries = [e for e in SEPARATOR.split(line) if e.strip()]
    return len(entries) >= 3 and sum(len(e.split()) for e in entries) <= ENTRY_WORDS * len(entries)


def is_entry(line: str) -> bool:
    """Whether a line without sentence could be one entry of a menu; items with figures and parts of verses could not."""
    return len(line.split()) <= ENTRY_WORDS and len(line) <= ENTRY_LETTERS and not re.search(r"\d|[,;:]\s*$", line)


def without_sentence(lines: list[bytes]) -> set[int]:
    """Positions of lines that are navigation or that no sentence end follows.

    A text without sentence ends in its larger part is not judged by them.
    """
    failing: set[int] = set()
    menu: list[int] = []
    unended: list[int] = []

    def close_menu() -> None:
        if len(menu) >= MENU_LINES:
            failing.update(menu)
        menu.clear()

    for i, raw in enumerate(lines):
        line = raw.decode("utf-8", "replace")
        if not line.strip():
            continue
        if SENTENCE_END.search(line):
            close_menu()
            unended.clear()
            continue
        unended.append(i)
        if is_navigation(line):
            failing.add(i)
        if is_entry(line):
            menu.append(i)
        else:
            close_menu()
    close_menu()
    if 2 * sum(len(lines[i]) for i in unended) > sum(map(len, lines)):
        unended.clear()
    return failing.union(unended)


def line_fails(line: bytes, words: list[bytes]) -> bool:
    """Whether a line with words is boilerplate, symbols, shouting or one repeated word."""
    n = len(words)
    symbols = len(line) - len(line.translate(None, SYMBOLS))
    if symbols * 4 >= n and symbols > 2:
        symbols -= len(AMOUNT_SIGN.findall(line))
        if symbols * 4 >= n and symbols > 2:
            return True
    if n >= 5 and line.count(b"!") * 2 > n:
        return True
    if n >= SHOUTED_WORDS and line.isupper():
        return True
    if n >= 8 and len(set(words)) * 4 < n and sum(a == b for a, b in zip(words, words[1:])) * 2 > n:
        return True
    phrases = {p.lower() for p in BOILERPLATE.findall(line)} if n <= BOILERPLATE_WORDS else ()
    notice = n <= NOTICE_WORDS and not SENTENCE_END.search(line.decode("utf-8", "replace"))
    return len(phrases) > 1 or (len(phrases) == 1 and notice)


@dataclass(frozen=True)
class LineReport:
    """Counts of a document, the words on lines that pass, and those lines."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    kept_words: int
    kept_lines: tuple[bytes, ...]


def inspect_lines(text: bytes | None) -> LineReport:
    text = text or b""
    words = text.split()
    seen: set[bytes] = set()
    copies, passed, kept = 0, 0, []
    lines = text.split(b"\n")
    failing = without_sentence(lines)
    for i, line in enumerate(lines):
        inside = line.split()
        if inside and line in seen:
            copies += 1
        elif not inside:
            kept.append(line)
        else:
            seen.add(line)
            if i not in failing and not line_fails(line, inside):
                passed += len(inside)
                kept.append(line)
    return LineReport(
        n_words=len(words),
        word_chars=len(text.translate(None, _SPACE + _CONTINUATION)),
        n_symbols=len(text) - len(text.translate(None, SYMBOLS)),
        n_dup_lines=copies,
        n_repeat_words=repeated_words(words),
        kept_words=passed,
        kept_lines=tuple(kept),
    )


def line_report(text: Column) -> Column:
    """Struct of the counts of :class:`LineReport` and the ``cleaned`` text of passing lines."""

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, kept_words long, cleaned string")
    def reported(texts: pd.Series) -> pd.DataFrame:
        reports = [inspect_lines(t) for t in texts]
        counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept_words")
        cleaned = [b"\n".join(r.kept_lines).decode("utf-8", "replace") for r in reports]
        return pd.DataFrame({**{c: [getattr(r, c) for r in reports] for c in counts}, "cleaned": cleaned})

    return reported(text.cast("binary"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its counts, ``base_failed``, ``kept`` and the ``cleaned`` text."""
    report = docs.select(id_col, line_report(F.col(text_col)).alias("r")).select(id_col, "r.*")
    words = F.col("n_words")
    base_failed = (words < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * words)
    lost = words - F.col("kept_words")
    return report.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & (lost <= MAX_LOST * words))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and verdict of every document."""
    return judge_documents(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
