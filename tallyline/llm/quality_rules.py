"""Quality rules for texts, applied as a cascade that stops at the first rule a text fails.

A text is dropped if any rule rejects it, so the order of rules changes the cost but not the result.
On a sample, each rule's time and share of rejections are measured; rules then run in order of
rejections per second.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from time import perf_counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.rows import read_documents
from tallyline.session import ship_package

#: Rows on which rules are timed, and the length of text up to which they are used. Only the order of rules depends on them.
SAMPLE_ROWS, SAMPLE_CHARS = 400, 50_000
#: Counts of a text that are part of the result.
COUNTS = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"


class Text:
    """A text with the counts that rules share, each worked out when first needed."""

    def __init__(self, text: str | None):
        self.data = (text or "").encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def word_chars(self) -> int:
        """Characters in words, that is all but ASCII white space."""
        return len(b"".join(self.words).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a window of three words found more than once."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        covered, end = 0, 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                covered += start + 3 - max(start, end)
                end = start + 3
        return covered


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


#: Hard limits that every corpus keeps.
BASE_RULES = (
    Rule("few_words", lambda t: len(t.words) < 50),
    Rule("repeated_phrases", lambda t: 100 * t.n_repeat_words > 50 * len(t.words)),
)
#: Signs of text that isn't prose.
PROSE_RULES = (
    Rule("word_length", lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words)),
    Rule("symbols", lambda t: 10 * t.n_symbols > len(t.words)),
    Rule("repeated_lines", lambda t: 10 * t.n_dup_lines > 3 * len(t.lines)),
    Rule("capitals", lambda t: 2 * sum(map(bytes.isupper, t.words)) > len(t.words)),
    Rule("words_without_letters", lambda t: 5 * sum(not w[-1:].isalpha() and w.isascii() and not any(
        65 <= b <= 90 or 97 <= b <= 122 for b in w) for w in t.words) > len(t.words)),
)


def measure(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int) -> dict[str, tuple[float, float]]:
    """Seconds and rejections of each rule on texts that pass the base rules, out of a few of ``docs``.

    ``take`` reads as few files as hold enough rows. Counts that the output needs anyway are worked out before the clock starts, so a
    rule's cost is what it adds to the cascade.
    """
    sample = docs.where(F.length("text") <= SAMPLE_CHARS).select("text").take(sample_rows)
    texts = [text for text in (Text(row["text"]) for row in sample) if not any(rule.rejects(text) for rule in BASE_RULES)]
    found = {}
    for text in texts:
        for name in COUNTS:
            getattr(text, name)
    for rule in rules:
        began = perf_counter()
        rejected = sum(bool(rule.rejects(text)) for text in texts)
        found[rule.name] = perf_counter() - began, rejected
    return found


def cascade(rules: tuple[Rule, ...], measured: dict[str, tuple[float, float]]) -> list[Rule]:
    """The rules in order of rejections per second, best first; those never measured come last."""

    def worth(rule: Rule) -> float:
        seconds, rejected = measured.get(rule.name, (1.0, 0))
        return rejected / max(seconds, 1e-9)

    return sorted(rules, key=worth, reverse=True)


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = PROSE_RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts and verdict for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (one of the
    base rules rejects the text) and kept (neither they nor any of ``rules`` do). Null and empty texts
    have no words and fail.
    """
    ship_package(docs.sparkSession)
    ordered = cascade(rules, measure(docs, rules, sample_rows))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in map(Text, batch.column("text").to_pylist()):
                failed = any(rule.rejects(text) for rule in BASE_RULES)
                kept = not failed and not any(rule.rejects(text) for rule in ordered)
                rows.append((len(text.words), *(getattr(text, c) for c in COUNTS), failed, kept))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:5]),
                 *(pa.array(c, pa.bool_()) for c in columns[5:])], ["doc_id", "n_words", *COUNTS, "base_failed", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judged, f"doc_id {id_type}, n_words long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """All documents judged by the base rules and the rules for prose."""
    return judge_quality(read_documents(spark, folder))
