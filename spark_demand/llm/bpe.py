"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid: two neighbours join by re-encoding a window around their border, widened
until everything outside is certain to stay.  A text is encoded half by half and joined up a tree,
on two levels.

Texts consist of pieces, matches of the tokenizer's split pattern, which are encoded separately.
Where two halves meet, the pieces around the border are cut anew.  The pattern never looks behind and
at most ``AHEAD`` characters ahead of a piece, so earlier pieces stay; later ones stay from the
first place on where a new and an old piece begin together.

A piece that spans the border joins the encodings of its two parts.  The tokens outside a window
are certain when each token at its edge and its neighbour outside are the encoding of their joint
bytes, because a token sequence is an encoding exactly if every adjacent pair in it is one.  So even
a text without spaces never needs time in the square of its length.  Decoding joins bytes up the
same kind of tree.

A missing text counts as empty; repeated rows each keep their own result.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.llm.text import read_table, whole

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that the split pattern may read beyond a piece.
AHEAD = 3
#: Characters of a text, or tokens to decode, that are taken directly; longer ones are halved.
SHORT = 1024
#: Bytes of a piece that are merged directly; longer ones are halved.
LEAF = 1024
#: Encodings of distinct pieces that a Python worker remembers before it starts afresh.
REMEMBERED = 400_000


class Encoder(dict):
    """Encodes text with the ranks of a vocabulary; as a dict, remembers encodings of pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        super().__init__()
        self.ranks, self.pieces = ranks, regex.compile(pattern).findall
        self.token_bytes = {i: b for b, i in ranks.items()}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[piece] = tuple(self.encode_bytes(piece.encode("utf-8", "replace")))
        return found

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(self.halved(text)[1]))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= SHORT:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def halved(self, text: str) -> tuple[list[str], list[tuple[int, ...]]]:
        """The pieces of a text and the encoding of each."""
        if len(text) <= SHORT:
            pieces = self.pieces(text)
            return pieces, list(map(self.__getitem__, pieces))
        half = len(text) // 2
        return self.neighbours(*self.halved(text[:half]), *self.halved(text[half:]))

    def neighbours(self, left: list[str], left_ids: list, right: list[str], right_ids: list) -> tuple[list[str], list[tuple[int, ...]]]:
        """Pieces and encodings of the joint text of two neighbours."""
        fixed, width = max(0, len(left) - AHEAD), 2 * AHEAD
        tail = left[fixed:]
        while True:
            joint = "".join(tail + right[:width])
            window = self.pieces(joint)
            if width >= len(right):
                new, old = len(window), len(right)
                break
            begins = {at: i for i, at in enumerate(accumulate(map(len, right[:width]), initial=sum(map(len, tail))))}
            ends = enumerate(accumulate(map(len, window[:-AHEAD])), 1)
            new, old = next(((i, begins[at]) for i, at in ends if at in begins), (0, 0))
            if new:
                break
            width *= 2
        if len(joint) <= SHORT:
            ids = list(map(self.__getitem__, window[:new]))
        else:  # Long pieces keep their encodings, or join those of their parts.
            known = dict(zip(tail + right[:old], left_ids[fixed:] + right_ids[:old]))
            if len(left[-1]) + len(right[0]) > SHORT:
                known[left[-1] + right[0]] = tuple(self.joined(list(left_ids[-1]), list(right_ids[0])))
            ids = [known.get(piece) or self[piece] for piece in window[:new]]
        return left[:fixed] + window[:new] + right[old:], left_ids[:fixed] + ids + right_ids[old:]

    def encode_bytes(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        if len(data) <= LEAF:
            return self.merged(data)
        half = len(data) // 2
        return self.joined(self.encode_bytes(data[:half]), self.encode_bytes(data[half:]))

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the joint bytes of two encodings."""
        width = 1
        while True:
            outer, inner, far = left[:-width], left[-width:] + right[:width], right[width:]
            window = self.merged(self.decode(inner))
            if (not outer or self.adjacent(outer[-1], window[0])) and (not far or self.adjacent(window[-1], far[0])):
                return outer + window + far
            width *= 2

    def adjacent(self, a: int, b: int) -> bool:
        return self.merged(self.token_bytes[a] + self.token_bytes[b]) == [a, b]

    def merged(self, data: bytes) -> list[int]:
        """Merge the adjacent pair of lowest rank, leftmost first, until none is in the vocabulary."""
        ranks, get = self.ranks, self.ranks.get
        if len(data) > 100:
            return self.merged_by_heap(data)
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [get(data[i : i + 2], 1 << 60) for i in range(len(data) - 1)]
        while pairs and (low := min(pairs)) < 1 << 60:
            i = pairs.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = get(parts[i - 1] + parts[i], 1 << 60)
            if i < len(pairs):
                pairs[i] = get(parts[i] + parts[i + 1], 1 << 60)
        return [ranks[p] for p in parts]

    def merged_by_heap(self, data: bytes) -> list[int]:
        """The same merges for long data: a heap of pairs over a linked list of parts."""
        n, get = len(data), self.ranks.get
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at i
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := get(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        alive = bytearray(b"\x01") * n
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not alive[i] or middle >= n or not alive[middle] or end[middle] != stop:
                continue
            alive[middle], end[i] = 0, stop
            if stop < n:
                before[stop] = i
                if (r := get(data[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := get(data[before[i] : stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        return [self.ranks[data[i : end[i]]] for i in range(n) if alive[i]]


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


@cache
def _worker_encoder(path: str) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    with open(path, "rb") as f:
        return Encoder(parse_ranks(f.read()))


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded(text: Column, ranks_file: str) -> Column:
    """Token ids of a text column.  ``ranks_file`` must be readable on every executor."""

    @F.pandas_udf("array<int>")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _worker_encoder(ranks_file)
        for texts in parts:
            yield texts.map(encoder.encode)

    return encode(whole(text))


def round_trip(text: Column, ranks_file: str) -> Column:
    """Token count, digest of the ids as text, and digest of the bytes they decode to."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _worker_encoder(ranks_file)
        names = {i: str(i).encode() for i in encoder.token_bytes}
        for texts in parts:
            rows = []
            for value in texts:
                ids = encoder.encode(value)
                rows.append((len(ids), hashlib.sha256(b" ".join(map(names.__getitem__, ids))).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(whole(text))


def tokens_of(df: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Token count and digests for every row's ``doc_id`` and ``text``."""
    return df.select("doc_id", round_trip(F.col("text"), ranks_file or default_ranks_file()).alias("t")).select("doc_id", "t.*")


def tokens_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    return tokens_of(read_table(spark, data_dir, "documents"))
