"""Toxic passages by maximum-scoring segment search.

Each word has a log-odds score of standing in a toxic text, estimated from
labelled documents with Dirichlet priors that back off from the word to its
beginnings.  One linear scan finds all maximal segments of positive total
score, and extreme-value statistics tell how surprising each segment is in a text
of that length.  A logistic curve turns the evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from churnlab.llm.common import materialize, whole_text

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 20_000

#: Lengths of the word beginnings that a rare word's score backs off to.
STEM_CHARS = (4, 5, 6, 7)

#: Pseudo-texts that the shorter beginning lends to the longer one.
PRIOR_COUNT = 4.0

#: A word or beginning is listed from so many appearances in toxic texts, or in
#: all; a text counts once for each of its words.  Others take the score of what
#: they back off to.
LEAST_TOXIC, LEAST_TOTAL = 3, 30

#: Taken off every word's score, so that neutral words end a segment.
DRIFT = 0.5

#: Scored words that a worker remembers, and their greatest length.
MEMO_ENTRIES, MEMO_CHARS = 600_000, 40

_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """``shares``: the toxic share of appearances of listed words (marked with a
    final blank) and beginnings; ``base``: that of all words; ``decay`` and
    ``scale``: the segment score's extreme-value distribution; ``slope`` and
    ``intercept``: the logistic curve."""

    shares: dict[str, float]
    base: float
    decay: float = 1.0
    scale: float = 1.0
    slope: tuple[float, ...] = (1.0, 0.0)
    intercept: float = 0.0


class _WordScores(dict):
    """The score of each word, made when first asked for."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model
        self.offset = math.log(model.base / (1 - model.base)) + DRIFT

    def __missing__(self, word: str) -> float:
        shares, best = self.model.shares, None
        for letters in _LETTERS.findall(word.lower()):
            share = shares.get(letters + " ")
            for size in reversed(STEM_CHARS):
                if share is None and len(letters) >= size:
                    share = shares.get(letters[:size])
            share = self.model.base if share is None else share
            best = share if best is None else max(best, share)
        score = -DRIFT if best is None else math.log(best / (1 - best)) - self.offset
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(word) <= MEMO_CHARS:
            self[word] = score
        return score


    def of_text(self, text: str) -> np.ndarray:
        """The scores of a text's words.  A word that only repeats the one before
        it is neutral, as it tells nothing new."""
        words = text.split()
        scores = np.fromiter(map(self.__getitem__, words), "f8", len(words))
        scores[1:][np.fromiter(map(str.__eq__, words[1:], words), "?", max(len(words) - 1, 0))] = -DRIFT
        return scores


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, total), by a linear scan that
    keeps a stack of candidates; runs of equal sign are taken as one item."""
    if not (scores > 0).any():
        return []
    turns = np.flatnonzero(np.diff(scores > 0)) + 1
    starts = np.concatenate(([0], turns))
    totals = np.add.reduceat(scores, starts)
    ends = np.append(turns, len(scores))
    stack: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum up to its end
    lower: list[int] = []  # for each candidate the last one before it that begins lower
    total = 0.0
    for start, end, value in zip(starts.tolist(), ends.tolist(), totals.tolist()):
        if value <= 0:
            total += value
            continue
        one = (start, end, total, total + value)
        total += value
        k = len(stack) - 1
        while k >= 0 and stack[k][2] >= one[2]:
            k = lower[k]
        # Join with earlier candidates as long as one begins lower and ends lower.
        while k >= 0 and stack[k][3] < one[3]:
            one, before = (stack[k][0], one[1], stack[k][2], one[3]), lower[k]
            del stack[k:], lower[k:]
            k = before
        stack.append(one)
        lower.append(k)
    return [(start, end, high - low) for start, end, low, high in stack]


def _evidence(scores: np.ndarray, model: ToxicityModel) -> tuple[float, float, list[tuple[int, int, float]]]:
    """The surprise (negative log of the expected number of such segments in a
    text of this length) of the best segment and summed over all significant
    ones, and those segments."""
    found = [(start, end, model.decay * total - math.log(model.scale * len(scores)))
             for start, end, total in maximal_segments(scores)]
    significant = [one for one in found if one[2] > 0]
    return max((one[2] for one in found), default=-5.0), sum(one[2] for one in significant), significant


def _features(best: float, total: float) -> tuple[float, float]:
    return max(-5.0, min(best, 20.0)), math.log1p(total)


def training_sample(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The text and label of at most ``limit`` labelled documents, chosen by a
    hash of the identifier; ``labels`` has columns ``id`` and ``label``."""
    chosen = labels.filter("label is not null and id is not null").orderBy(F.xxhash64("id"), "id").limit(limit)
    return (docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
            .join(F.broadcast(chosen), "id").select("text", "label"))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"]):
            (toxic if label else clean).update(set(_LETTERS.findall(text.lower())))
        words = list(toxic.keys() | clean.keys())
        yield pd.DataFrame({"word": words, "toxic": [toxic[w] for w in words], "clean": [clean[w] for w in words]})


def fit_toxicity(sample: DataFrame) -> ToxicityModel | None:
    """Fits the model on rows of ``text`` and ``label`` (1 if toxic), of which
    there must be a bounded number.  None without rows of both labels."""
    words = sample.mapInPandas(_count_words, "word string, toxic long, clean long")
    stems = F.array(F.concat("word", F.lit(" ")), *(F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_CHARS), F.lit(""))
    counts = (words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .select(F.explode(stems).alias("stem"), "toxic", "clean").filter("stem is not null")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .filter((F.col("toxic") >= LEAST_TOXIC) | (F.col("toxic") + F.col("clean") >= LEAST_TOTAL) | (F.col("stem") == "")))
    table = {stem: (toxic, clean) for stem, toxic, clean in counts.toPandas().itertuples(index=False)}
    toxic, clean = table.pop("", (0, 0))
    if not toxic or not clean:
        return None
    model = ToxicityModel({}, toxic / (toxic + clean))
    for stem in sorted(table, key=lambda s: (s.endswith(" "), len(s))):
        letters = stem.rstrip(" ")
        shorter = next((model.shares[letters[:n]] for n in reversed(STEM_CHARS)
                        if n < len(stem) and n <= len(letters) and letters[:n] in model.shares), model.base)
        a, b = table[stem]
        model.shares[stem] = (a + PRIOR_COUNT * shorter) / (a + b + PRIOR_COUNT)
    return _calibrate(sample, model)


def _calibrate(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fits the extreme-value distribution to the best segments of clean texts,
    and the logistic curve to the evidence in all."""

    def best_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = _WordScores(model)
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                own = scores.of_text(text)
                rows.append((int(label), len(own), [s[2] for s in maximal_segments(own)]))
            yield pd.DataFrame(rows, columns=["label", "n", "totals"])

    seen = materialize(sample.mapInPandas(best_segments, "label int, n long, totals array<double>").filter("n > 0"))
    # One row of numbers for each sampled text.
    found = seen.select("label", "n", F.coalesce(F.array_max("totals"), F.lit(0.0)).alias("top")).toPandas()
    clean = found[found["label"] == 0]
    # Gumbel distribution: its spread gives the decay, its mean the scale.
    model.decay = math.pi / math.sqrt(6) / max(float(np.std(clean["top"])), 0.1)
    model.scale = float(np.exp(np.mean(model.decay * clean["top"] - np.log(clean["n"])) - np.euler_gamma))
    surprise = F.transform("totals", lambda one: one * model.decay - F.log(F.col("n") * model.scale))
    evidence = seen.select("label", F.coalesce(F.array_max(surprise), F.lit(-5.0)).alias("best"),
                           F.aggregate(surprise, F.lit(0.0), lambda total, one: total + F.greatest(one, F.lit(0.0))).alias("total")).toPandas()
    label = evidence["label"].to_numpy()
    rows = [_features(best, total) for best, total in zip(evidence["best"], evidence["total"])]
    x = np.column_stack([np.array(rows), np.ones(len(rows))])
    weights = np.zeros(3)
    for _ in range(50):  # Newton steps of a slightly ridged logistic regression
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), x.T @ (label - p) - 0.01 * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    model.slope, model.intercept = tuple(weights[:2].tolist()), float(weights[2])
    return model


_SCORED = "score double, passages array<struct<start:int,end:int,surprise:double>>"


def _scorer(docs: DataFrame, model: ToxicityModel):
    """The function that scores texts, as a Spark column function."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(_SCORED)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        scores = _WordScores(model)
        for batch in batches:
            rows = []
            for text in batch:
                best, total, found = _evidence(scores.of_text(text), model)
                a, b = _features(best, total)
                odds = model.slope[0] * a + model.slope[1] * b + model.intercept
                rows.append((1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))),
                             [dict(zip(("start", "end", "surprise"), one)) for one in found]))
            yield pd.DataFrame(rows, columns=["score", "passages"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The identifier, ``score`` (probability that the text is toxic) and
    ``passages`` (start and end in words, and surprise) of every document.

    A null or empty text has no passages and the lowest score.  Without a model
    every score is 0.  Repeated rows and null identifiers stay as they are, and
    other columns are not read.
    """
    if model is None:
        nothing = F.from_json(F.lit('{"score": 0.0, "passages": []}'), _SCORED)
        return docs.select(F.col(id_column), nothing.alias("s")).select(id_column, "s.*")
    return docs.select(F.col(id_column), _scorer(docs, model)(whole_text(text_column)).alias("s")).select(id_column, "s.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float, text_column: str = "text") -> DataFrame:
    """``docs`` without texts that score ``threshold`` or more.  Without a model all
    stay.  All columns are carried along."""
    return docs if model is None else docs.filter(_scorer(docs, model)(whole_text(text_column))["score"] < threshold)
