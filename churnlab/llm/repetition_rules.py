"""Quality rules on how much a text repeats itself.

The words of many texts are sorted together as suffixes, text by text, by prefix
doubling; longest common prefixes of neighbours in that order give the maximal
repeated passages.  The rules limit the share of words that such passages cover
and the length of the longest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from churnlab.llm.common import ASCII_SPACES, whole_text

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

#: Texts of fewer words fail, and so do texts with a larger share of words in
#: three-word windows that occur twice or more.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

#: A repeated passage has this many words at least.
PASSAGE_WORDS = 10

#: Greatest share of words in repeated passages, and greatest length of one passage as
#: a share of the text.  A passage that occurs twice covers twice its length, so the
#: second limit only tells something below half of the first.  Of labelled good texts
#: 99.9% have no passage over 0.15.
MOST_COVERED = 0.4
LONGEST_PASSAGE = 0.17

#: Words whose suffixes are sorted at once.
SORTED_WORDS = 1_000_000

_COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "passage_words long, longest_passage long")


class _Numbers(dict):
    """A number for each word, from 1."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) + 1
        return number


def longest_repeats(words: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage beginning there that also
    begins elsewhere in the same text.  ``words`` are numbers from 1;
    ``text_ends`` holds, for each word, the position after its text's last."""
    n = len(words)
    longest = np.zeros(n, "i8")
    if not n:
        return longest
    key = text_ends * np.int64(words.max() + 1) + words
    order = np.argsort(key, kind="stable")
    first = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    bucket = np.empty(n, "i8")
    bucket[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))  # a bucket's name is its first place
    levels, reach = [bucket], 1
    open_places = np.flatnonzero(~(first & np.append(first[1:], True)))  # in buckets of two or more
    while len(open_places):
        suffixes = order[open_places]
        later = suffixes + reach
        inside = later < text_ends[suffixes]
        second = np.where(inside, bucket[np.where(inside, later, 0)] + 1, 0)
        by = np.lexsort((second, bucket[suffixes]))
        suffixes, second, old = suffixes[by], second[by], bucket[suffixes][by]
        order[open_places] = suffixes
        fresh = np.concatenate(([True], (old[1:] != old[:-1]) | (second[1:] != second[:-1])))
        bucket = bucket.copy()
        bucket[suffixes] = open_places[np.maximum.accumulate(np.where(fresh, np.arange(len(by)), 0))]
        levels.append(bucket)
        open_places = open_places[~(fresh & np.append(fresh[1:], True))]
        reach *= 2
    left, right = order[:-1], order[1:]
    same = levels[0][left] == levels[0][right]
    left, right = left[same], right[same]
    common = np.zeros(len(left), "i8")
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < text_ends[left]) & (b < text_ends[right])
        equal = inside & (levels[level][np.where(inside, a, 0)] == levels[level][np.where(inside, b, 0)])
        common += equal * np.int64(1 << level)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered_words(longest: np.ndarray, least: int, span: int | None = None) -> np.ndarray:
    """Marks the words in repeated passages of ``least`` words or more: whole
    passages, or only their first ``span`` words from each beginning."""
    starts = np.flatnonzero(longest >= least)
    steps = np.zeros(len(longest) + 1, "i8")
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + (longest[starts] if span is None else span), -1)
    return np.cumsum(steps[:-1]) > 0


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the runs of ``values`` that end before ``ends``."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], ends))])


def _measure(texts: list[str], words: list[list[bytes]]) -> pd.DataFrame:
    sizes = np.array([len(w) for w in words], "i8")
    ends, numbers = np.cumsum(sizes), _Numbers()
    flat = np.fromiter((x for w in words for x in map(numbers.__getitem__, w)), "i8", int(sizes.sum()))
    longest = longest_repeats(flat, np.repeat(ends, sizes))
    top = np.zeros(len(texts), "i8")
    np.maximum.at(top, np.repeat(np.arange(len(texts)), sizes), longest)
    repeated_lines = []
    for text in texts:
        lines = [line for line in text.split("\n") if line.strip(ASCII_SPACES)] if "\n" in text else []
        repeated_lines.append(len(lines) - len(set(lines)))
    return pd.DataFrame({
        "n_words": sizes,
        "word_chars": [len(text) - sum(map(text.count, ASCII_SPACES)) for text in texts],
        "n_symbols": [sum(map(text.count, SYMBOLS)) for text in texts],
        "n_dup_lines": repeated_lines,
        "n_repeat_words": _sums(covered_words(longest, 3, 3), ends),
        "passage_words": _sums(covered_words(longest, PASSAGE_WORDS), ends),
        "longest_passage": top})


def _repetition(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found, texts, words, n = [], [], [], 0
        for text in batch:
            texts.append(text)
            words.append(text.encode().split())
            n += len(words[-1])
            if n >= SORTED_WORDS:
                found.append(_measure(texts, words))
                texts, words, n = [], [], 0
        yield pd.concat([*found, _measure(texts, words)], ignore_index=True)


def repetition_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the identifier, counts of words, characters in
    words, symbols, repeated lines and words in repeated three-word windows,
    the words in repeated passages, the longest repeat, ``base_failed`` and
    ``kept``.

    A null text has no words and fails.  Repeated rows and null identifiers
    stay as they are, and other columns are not read.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    repetitive = ((F.col("passage_words") > MOST_COVERED * F.col("n_words"))
                  | (F.col("longest_passage") > LONGEST_PASSAGE * F.col("n_words")))
    return (docs.select(F.col(id_column), F.pandas_udf(_repetition, _COLUMNS)(whole_text(text_column)).alias("m"))
            .select(id_column, "m.*").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~repetitive))
