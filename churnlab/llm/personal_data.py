"""Personal data by fixed patterns and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers.  Other mentions of
the same data often lack what the patterns need: a phone number without its
country code, or an address cut down to its name.  Mentions in a document are
nodes of a random field: neighbours are linked, and so are distant mentions
that repeat each other.  What the patterns found is given, and loopy message
passing carries its labels to the other mentions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from churnlab.llm.common import whole_text

KINDS = ("email", "ip", "card", "phone")

#: Documents that the field's weights are fitted on, at most.
TRAINING_DOCUMENTS = 5_000

#: Shares of digits that two numbers must have at their end to repeat each other.
SHARED_DIGITS = 7

#: Strength of agreement between linked mentions before any data is seen, and the
#: weight of that belief.
AGREEMENT, BELIEF = 4.0, 20.0

MESSAGE_ROUNDS = 20

#: A mention is personal data if its probability of having no label is below this.
MOST_DOUBT = 0.5

#: Patterns are written so that a failed attempt isn't repeated inside the same
#: run of digits; this finds the same matches in linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,3}[0-9])*+")
_NOT_DIGITS = re.compile("[^0-9]+")

Span = tuple[int, int, int]  # start, end, kind


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(int("0246813579"[int(d)]) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: start, end and kind, by start and then kind."""
    found = []
    if "@" in text:
        last = 0
        for match in _DOMAIN.finditer(text):
            start = match.start()
            while start > last and text[start - 1] in _LOCAL_CHARS:
                start -= 1
            if start < match.start():
                found.append((start, match.end(), 0))
                last = match.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), match.end(), 1))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := _NOT_DIGITS.sub("", match[0])) <= 19 and _luhn(digits):
            found.append((match.start(), match.end(), 2))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
                found.append((match.start(), match.end(), 3))
    found.sort(key=lambda span: (span[0], span[2]))
    return found


def _mentions(text: str, given: list[Span]) -> tuple[list[Span], list[str]]:
    """All mentions in order, with kind -1 where no pattern found any, and for
    each a key that mentions of the same data share."""
    spans, names = list(given), {}
    for start, end, kind in given:
        if kind == 0:
            name = text[start:end].partition("@")[0]
            if not name.isalpha():  # plain words may mean something else
                names[name.lower()] = name
    taken = sorted((start, end) for start, end, _ in given)
    free = [(match.start(), match.end()) for match in _NUMBER.finditer(text) if match.end() - match.start() >= SHARED_DIGITS]
    if names:
        whole = re.compile(r"(?<![\w.%+-])(?:" + "|".join(map(re.escape, sorted(names))) + r")(?![\w%+-])", re.IGNORECASE)
        free += [match.span() for match in whole.finditer(text)]
    free.sort()
    at = reach = 0
    for start, end in free:
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= start:
            spans.append((start, end, -1))
            reach = end
    spans.sort()
    keys = []
    for start, end, kind in spans:
        word = text[start:end]
        digits = _NOT_DIGITS.sub("", word)
        keys.append(word.partition("@")[0].lower() if kind == 0 or word.lower() in names
                    else digits[-SHARED_DIGITS:] if kind != 1 and len(digits) >= SHARED_DIGITS else word)
    return spans, keys


def _shape(word: str) -> int:
    """A mention's appearance, as one of 16 classes."""
    digits = len(_NOT_DIGITS.sub("", word))
    return (0 if digits < 7 else 1 if digits < 10 else 2 if digits < 14 else 3) * 4 + 2 * ("." in word) + (" " in word or "-" in word)


def _links(keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of mentions with the same key, each with the next one like it."""
    last: dict[str, int] = {}
    pairs = []
    for i, key in enumerate(keys):
        if key in last:
            pairs.append((last[key], i))
        last[key] = i
    both = np.array(pairs, "i8").reshape(-1, 2)
    return both[:, 0], both[:, 1]


def label_mentions(shapes: np.ndarray, given: np.ndarray, keys: list[str], weights: dict[str, np.ndarray]) -> np.ndarray:
    """Each mention's probability of each label (none, then ``KINDS``), by loopy
    message passing.  ``given`` holds labels that are known, or -1."""
    own = weights["shape"][shapes].copy()
    known = given >= 0
    own[known] = -50.0
    own[known, given[known]] = 0.0
    left, right = _links(keys)
    chain = np.arange(len(keys) - 1)
    sources = np.concatenate([left, right, chain, chain + 1])
    targets = np.concatenate([right, left, chain + 1, chain])
    n, m = len(left), len(chain)
    back = np.concatenate([np.arange(n, 2 * n), np.arange(n), np.arange(2 * n + m, 2 * n + 2 * m), np.arange(2 * n, 2 * n + m)])
    strength = np.exp(np.concatenate([np.full(2 * n, weights["skip"]), np.full(2 * m, weights["chain"])]))[:, None]
    messages = np.zeros((len(sources), own.shape[1]))
    for _ in range(MESSAGE_ROUNDS):
        total = own.copy()
        np.add.at(total, targets, messages)
        sent = total[sources] - messages[back]
        sent = np.exp(sent - sent.max(1, keepdims=True))
        fresh = np.log(sent.sum(1, keepdims=True) + (strength - 1) * sent)  # linked mentions tend to agree
        fresh -= fresh.max(1, keepdims=True)
        change = np.abs(fresh - messages).max(initial=0)
        messages = 0.5 * messages + 0.5 * fresh
        if change < 1e-3:
            break
    total = own.copy()
    np.add.at(total, targets, messages)
    total = np.exp(total - total.max(1, keepdims=True))
    return total / total.sum(1, keepdims=True)


def fit_field(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              limit: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """The field's weights from the pattern labels of at most ``limit`` documents,
    chosen by a hash of the identifier: how often each shape has each label,
    and how much more often than by chance linked mentions agree."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for text in batch["text"]:
                spans, keys = _mentions(text, pattern_spans(text))
                labels = [kind + 1 for _, _, kind in spans]
                seen.update(("shape", _shape(text[start:end]), kind + 1) for start, end, kind in spans)
                seen.update(("skip", int(labels[a] == labels[b]), 0) for a, b in zip(*_links(keys)) if labels[a] and labels[b])
                seen.update(("chain", int(a == b), 0) for a, b in zip(labels, labels[1:]))
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["what", "a", "b", "n"])

    chosen = (docs.select(F.col(id_column).alias("id")).filter("id is not null").distinct()
              .orderBy(F.xxhash64("id"), "id").limit(limit))
    rows = (docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
            .join(F.broadcast(chosen), "id").select("text").mapInPandas(count, "what string, a int, b int, n long")
            .groupBy("what", "a", "b").agg(F.sum("n")).collect())
    table, shape = Counter({(what, a, b): n for what, a, b, n in rows}), np.ones((16, 1 + len(KINDS)))
    for (what, a, b), n in table.items():
        if what == "shape":
            shape[a, b] += n
    prior = BELIEF / (1 + np.exp(-AGREEMENT))
    skip = (table["skip", 1, 0] + prior) / (table["skip", 0, 0] + BELIEF - prior)
    chain = (table["chain", 1, 0] + BELIEF) / (table["chain", 0, 0] + BELIEF)
    # A pattern's misses must not count as proof that a mention is harmless.
    return {"shape": np.log(shape / shape.sum(1, keepdims=True)).clip(-4.0), "skip": np.log(skip * len(KINDS)),
            "chain": np.clip(np.log(chain), 0.0, 0.2)}


def all_spans(text: str, weights: dict[str, np.ndarray]) -> tuple[list[Span], list[Span]]:
    """What the patterns find, and that together with what the field adds."""
    given = pattern_spans(text)
    if not given:
        return given, given
    spans, keys = _mentions(text, given)
    repeated = {key for key, (_, _, kind) in zip(keys, spans) if kind >= 0}
    if not any(kind < 0 and key in repeated for key, (_, _, kind) in zip(keys, spans)):
        return given, given  # no message could change a label
    shapes = np.array([_shape(text[start:end]) for start, end, _ in spans])
    labels = np.array([kind + 1 if kind >= 0 else -1 for _, _, kind in spans])
    belief = label_mentions(shapes, labels, keys, weights)
    added = [(start, end, int(row[1:].argmax())) for (start, end, kind), key, row in zip(spans, keys, belief)
             if kind < 0 and key in repeated and row[0] < MOST_DOUBT]  # neighbours alone are no proof
    return given, sorted(given + added, key=lambda span: (span[0], span[2]))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, weights: dict[str, np.ndarray], id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """The identifier, counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` of
    pattern matches, ``base`` (those matches) and ``spans`` (all personal data), as
    ``kind:start:end`` in characters, joined by commas.

    A null or empty text has none.  Repeated rows and null identifiers stay as
    they are, and other columns are not read.
    """
    kind = ", ".join(f"n_{name} long" for name in KINDS) + ", base string, spans string"

    @F.pandas_udf(kind)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                given, spans = all_spans(text, weights)
                counts = Counter(kind for _, _, kind in given)
                rows.append((*(counts[k] for k in range(len(KINDS))), _written(given), _written(spans)))
            yield pd.DataFrame(rows, columns=[*(f"n_{name}" for name in KINDS), "base", "spans"])

    return docs.select(F.col(id_column), find(whole_text(text_column)).alias("f")).select(id_column, "f.*")


def mask_personal_data(docs: DataFrame, weights: dict[str, np.ndarray], text_column: str = "text") -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind in brackets,
    such as ``[EMAIL]``.  Overlapping pieces are replaced together.  Null texts
    and all other columns stay as they are."""

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def masked(text: str | None) -> str | None:
            parts, last = [], 0
            for start, end, kind in all_spans(text, weights)[1] if text else ():
                if start >= last:
                    parts += [text[last:start], f"[{KINDS[kind].upper()}]"]
                last = max(last, end)
            return "".join([*parts, text[last:]]) if parts else text

        for batch in batches:
            yield batch.map(masked)

    return docs.withColumn(text_column, mask(text_column))
