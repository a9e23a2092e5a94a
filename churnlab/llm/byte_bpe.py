"""Byte-level byte-pair encoding and decoding in two tiers.

A minimal perfect hash finds pre-tokens that are whole entries of the
vocabulary.  The others are merged pair by pair: a heap holds the ranks of
adjacent pairs over a linked list of the pre-token's bytes.
"""

from __future__ import annotations

import base64
import heapq
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, functions as F

from churnlab.llm.common import slices, whole_text

#: How the rank files' tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Unicode white space, as ``\s`` means it in the pattern above.
_SPACE = "\t-\r \x85\xa0  -     　"

#: The same split in terms of plain character classes, which are faster to match:
#: runs of western letters, ASCII digits and ASCII signs are pre-tokens as they
#: stand, unless a character follows that could belong to the run.  Anything else
#: up to the next white space is split by the full pattern; no pre-token goes
#: across white space, but for one space before it.
_CHUNK = re.compile(
    " ?[A-Za-zªµºÀ-ÖØ-öø-ÿ]++(?![^\x00-\xff])"
    "| ?[0-9]++(?![^\x00-\x7f])"
    "|(?!') ?[!-/:-@\\[-`{-~]++(?![^\x00-\x7f])"
    f"| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: Encoded chunks that a worker remembers, and their greatest length.
MEMO_ENTRIES = 400_000
MEMO_CHARS = 40

#: Texts whose ids are handed back together.
ENCODED_TOGETHER = 500


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The vocabulary in a rank file: each token's bytes and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class PerfectHash:
    """Token bytes to rank, by hash and displace: a first hash picks a bucket, and
    the bucket's seed sends each of its keys to a slot of its own."""

    def __init__(self, ranks: dict[bytes, int]):
        size = len(ranks)
        self.n_buckets = max(1, size // 2)
        self.seeds = [0] * self.n_buckets
        self.keys: list[bytes | None] = [None] * size
        self.ranks = [0] * size
        buckets: list[list[bytes]] = [[] for _ in range(self.n_buckets)]
        for key in ranks:
            buckets[xxhash.xxh3_64_intdigest(key) % self.n_buckets].append(key)
        order = sorted(range(self.n_buckets), key=lambda b: -len(buckets[b]))
        for bucket in order:
            seed, members = 1, buckets[bucket]
            while len(members) > 1:
                slots = {xxhash.xxh3_64_intdigest(key, seed) % size for key in members}
                if len(slots) == len(members) and all(self.keys[slot] is None for slot in slots):
                    for key in members:
                        slot = xxhash.xxh3_64_intdigest(key, seed) % size
                        self.keys[slot], self.ranks[slot] = key, ranks[key]
                    break
                seed += 1
            self.seeds[bucket] = seed
        free = (slot for slot, key in enumerate(self.keys) if key is None)
        for bucket in order:
            if len(buckets[bucket]) == 1:  # a lone key takes a free slot, noted as a negative seed
                slot, key = next(free), buckets[bucket][0]
                self.keys[slot], self.ranks[slot], self.seeds[bucket] = key, ranks[key], ~slot

    def get(self, key: bytes) -> int | None:
        """The rank of ``key``, or None if it isn't in the vocabulary."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.n_buckets]
        slot = ~seed if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % len(self.keys)
        return self.ranks[slot] if self.keys[slot] == key else None


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ranks that remain of ``piece`` after always merging the adjacent pair
    of lowest rank, leftmost first."""
    n, get = len(piece), ranks.get
    pair = [get(piece[i:i + 2]) for i in range(n - 1)]  # rank of the part at i joined with the next one
    heap = [rank << 32 | i for i, rank in enumerate(pair) if rank is not None]
    heapq.heapify(heap)
    pair.append(None)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        top = heapq.heappop(heap)
        left = top & 0xFFFFFFFF
        if pair[left] != top >> 32:
            continue  # one of the two parts has changed since
        right = after[left]
        stop = after[left] = after[right]
        pair[right] = pair[left] = None
        if stop < n:
            before[stop] = left
            rank = pair[left] = get(piece[left:after[stop]])
            if rank is not None:
                heapq.heappush(heap, rank << 32 | left)
        if left:
            first = before[left]
            rank = pair[first] = get(piece[first:stop])
            if rank is not None:
                heapq.heappush(heap, rank << 32 | first)
    parts, at = [], 0
    while at < n:
        parts.append(ranks[piece[at:after[at]]])
        at = after[at]
    return parts


class Encoder(dict):
    """Chunk of text to its ids as little-endian 32-bit numbers, made when first
    asked for."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.ranks = parse_ranks(rank_file)
        self.whole = PerfectHash(self.ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, chunk: str) -> bytes:
        letters = chunk[1:] if chunk[0] == " " else chunk
        parts = [chunk] if letters.isalpha() else self.split(chunk)
        if len(parts) > 1:  # such as a word and a comma; the word may be known
            packed = b"".join(map(self.__getitem__, parts))
        else:
            piece = chunk.encode()
            rank = self.whole.get(piece)
            ids = merge_bytes(piece, self.ranks) if rank is None else (rank,)
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(chunk) <= MEMO_CHARS:
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, _CHUNK.findall(text))), "<i4")


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> Encoder:
    """One encoder for each worker process and vocabulary."""
    return Encoder(rank_file)


@lru_cache(maxsize=2)
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    """Each rank's bytes; decoding needs no more."""
    return {rank: token for token, rank in parse_ranks(rank_file).items()}


def decode(ids: np.ndarray, rank_file: bytes) -> bytes:
    """The bytes that ids stand for."""
    return b"".join(map(_tokens(rank_file).__getitem__, ids.tolist()))


def read_rank_file(path: str) -> bytes:
    """A rank file (a token in base64 and its rank on each line), of a few MB at most."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_file: bytes, id_column: str = "doc_id", text_column: str = "text",
                 and_decode: bool = False) -> DataFrame:
    """The identifier, ``ids`` (array of int) and ``n_tokens`` of each text, and on
    request ``decoded``, the bytes that its ids decode to.

    Strings that look like special tokens are ordinary text.  A null or empty
    text has no ids.  Repeated rows and null identifiers stay as they are,
    and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        for batch in slices(batches, ENCODED_TOGETHER):
            ids = batch["text"].map(encoder.encode)
            columns = {"id": batch["id"], "ids": ids}
            yield pd.DataFrame(columns | ({"decoded": ids.map(lambda row: decode(row, shared.value))} if and_decode else {}))

    kind = "id string, ids array<int>" + ", decoded binary" * and_decode
    rows = docs.select(F.col(id_column).cast("string").alias("id"), whole_text(text_column).alias("text"))
    return rows.mapInPandas(encode, kind).select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), "ids", F.size("ids").cast("long").alias("n_tokens"),
        *["decoded"] * and_decode)


def decode_ids(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its column ``ids`` stands for.
    Null ids give null, and an id outside the vocabulary is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def decoded(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in ids:
            yield batch.map(lambda row: None if row is None else decode(row, shared.value))

    return encoded.withColumn("decoded", decoded("ids"))
