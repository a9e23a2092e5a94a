"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; the pieces are packed by minimum bin
slack.  Each sequence begins with the longest piece left, and a subset-sum
programme over the lengths still available (a bitset of reachable sums) finds
the combination that fills the rest best.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from churnlab.llm.common import materialize, whole_text

#: Tokens in a sequence.
SEQUENCE_TOKENS = 4096

#: The id that ends each document.
END_OF_DOCUMENT = 1

#: Pieces packed together in one task.  Each such share leaves at most a few
#: sequences that aren't full, out of thousands.
SHARE_PIECES = 50_000

#: Encoded words that a worker remembers, and their greatest length.
MEMO_ENTRIES = 600_000
MEMO_CHARS = 40

#: Lower-case Latin letters, as a range of a pattern.
_LETTERS = "a-zß-öø-ɏ"

#: Words, in lower case, of printable ASCII and Latin letters, and how the
#: vocabulary's tokenizer splits them.
_LATIN_WORD = re.compile(f"[!-~{_LETTERS}]+")
_LATIN_SPLIT = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^0-9{_LETTERS}]+")

#: The characters that stand for bytes in the vocabulary: printable ones for
#: themselves, the others for those from 256 on, in order.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - set(_SHOWN)))}


class PartIds(dict):
    """A part of a word, as the tokenizer splits it, to its ids as little-endian
    32-bit numbers, made when first asked for."""

    def __init__(self, model):
        super().__init__()
        self.model = model

    def __missing__(self, part: str) -> bytes:
        shown = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        packed = np.array([token.id for token in self.model.tokenize(shown)], "<u4").tobytes()
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(part) <= MEMO_CHARS:
            self[part] = packed
        return packed


class WordIds(dict):
    """A word (UTF-8, without ASCII white space) to its ids as little-endian
    32-bit numbers, made when first asked for.

    The tokenizer drops white space and never joins words across it, so a text's
    ids are those of its words.  Words of Latin letters and printable ASCII go
    straight to the merge model, which saves the slower general normalisation.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.parts = PartIds(self.tokenizer.model)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        lower = text.lower()
        if _LATIN_WORD.fullmatch(lower):
            packed = b"".join(map(self.parts.__getitem__, _LATIN_SPLIT.findall(lower)))
        else:
            packed = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(word) <= MEMO_CHARS:
            self[word] = packed
        return packed


@lru_cache(maxsize=2)
def _word_ids(tokenizer_json: str) -> WordIds:
    """One table of words for each worker process and vocabulary."""
    return WordIds(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """A tokenizer's JSON file, of a few MB at most."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_pieces(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text",
                 sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of each document: the identifier, ``piece`` (from 0), ``start``
    (the document's tokens before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit numbers).

    A null or empty text is the end token alone.  Repeated rows and null
    identifiers stay as they are, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        get = _word_ids(shared.value).__getitem__
        for batch in texts:
            yield batch.map(lambda text: b"".join(map(get, text.encode().split())) + end)

    size = 4 * sequence_tokens
    n_pieces = F.ceil(F.octet_length("all_ids") / size).cast("int")
    return (docs.select(F.col(id_column), encode(whole_text(text_column)).alias("all_ids"))
            .select(id_column, "all_ids", F.explode(F.sequence(F.lit(0), n_pieces - 1)).alias("piece"))
            .select(id_column, "piece", (F.col("piece").cast("long") * sequence_tokens).alias("start"),
                    F.substring("all_ids", F.col("piece") * size + 1, F.lit(size)).alias("ids"))
            .select(id_column, "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"))


def fullest_bins(counts: np.ndarray, capacity: int) -> Iterator[tuple[list[int], int]]:
    """Empties ``counts`` (pieces left of each length) bin by bin: yields the
    lengths in a bin and how many bins are filled alike."""
    lengths = [int(length) for length in np.flatnonzero(counts)[::-1]]
    left = {length: int(counts[length]) for length in lengths}
    while lengths:
        first = lengths[0]
        room = capacity - first
        left[first] -= 1
        reach, steps, mask = 1, [], (1 << room + 1) - 1
        for length in lengths:
            if length > room:
                continue
            for _ in range(min(left[length], room // length)):
                steps.append((length, reach))
                grown = (reach | reach << length) & mask
                if grown == reach:
                    break
                reach = grown
            if reach >> room & 1:
                break
        left[first] += 1
        total, chosen = reach.bit_length() - 1, [first]
        for length, before in reversed(steps):
            if not before >> total & 1:
                chosen.append(length)
                total -= length
        times = min(left[length] // chosen.count(length) for length in set(chosen))
        for length in chosen:
            left[length] -= times
        if any(left[length] == 0 for length in chosen):
            lengths = [length for length in lengths if left[length]]
        yield chosen, times


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, share_pieces: int = SHARE_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence.

    Needs a column ``length`` of 1 to ``sequence_tokens``; input columns named
    like the two new ones are replaced, and all others are carried along,
    nulls and repeated rows included.  An empty table gives an empty result.
    The pieces are dealt evenly into shares, which are packed side by side.
    """
    kept = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    packed = materialize(pieces.select(F.struct(*kept).alias("row"), F.col("length").cast("int").alias("length")))
    shares = -(-packed.count() // share_pieces) or 1

    def pack(share: pd.DataFrame) -> pd.DataFrame:
        share = share.sort_values(["length", "number"], ignore_index=True)
        length = share["length"].to_numpy()
        counts = np.bincount(length, minlength=sequence_tokens + 1)
        following = np.concatenate(([0], np.cumsum(counts)))[:-1]  # of each length, the next row to place
        sequence, offset = np.zeros(len(share), "i8"), np.zeros(len(share), "i8")
        n_bins = 0
        for chosen, times in fullest_bins(counts, sequence_tokens):
            at = 0
            for one in chosen:
                rows = slice(following[one], following[one] + times)
                sequence[rows], offset[rows] = np.arange(n_bins, n_bins + times), at
                following[one] += times
                at += one
            n_bins += times
        return pd.DataFrame({"number": share["number"], "sequence_id": sequence + (int(share["share"].iloc[0]) << 40), "offset": offset})

    numbered = packed.select("row", "length", F.monotonically_increasing_id().alias("number"))
    places = (numbered.select("number", "length", F.pmod(F.xxhash64("number"), F.lit(shares)).alias("share"))
              .groupBy("share").applyInPandas(pack, "number long, sequence_id long, offset long"))
    return numbered.join(places, "number").select("row.*", "sequence_id", "offset")
