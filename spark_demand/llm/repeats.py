"""Removal of passages that occur earlier in a corpus, by blockwise suffix sorting.

Every byte goes that lies in a string of ``length`` bytes which also starts earlier: in a document
with a smaller id, or earlier in the same one.  Strings never cross documents.

Comparing all suffixes would move many times the corpus.  A difference cover avoids it: of any two
positions, some shift below ``PERIOD`` leads to two positions of the cover sample.  So two
suffixes can agree in ``length`` bytes only where a pair of sample positions agrees in the
``length - PERIOD + 1`` bytes that remain.  The sample is ranked first; then only suffixes next to
a tied sample are sorted.  Both sorts take one bucket of the key range at a time, and
the number of buckets grows with the corpus, so that none outgrows a task.  A block of text sends
each key once, however often it repeats there.

Large groups of copies would still fill the buckets.  So texts are also cut into sections where
their content says so, each with the ``length - 1`` bytes that follow.  The suffixes of a
section that occurs earlier as a whole need no sorting: the earlier section stands for them.

Suffixes are sorted by 96-bit fingerprints of their first ``length`` bytes, as only ties count.
Missing texts count as empty.  Of rows with one id, those with the smaller text hash come first;
equal rows follow each other in any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from spark_demand.llm.text import read_table, whole
from spark_demand.session import materialize

LENGTH = 100
#: A perfect difference cover: every number below the period is a difference of two elements.
#: A short period compares samples over most of ``length``, so that common phrases do not tie.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
#: Bytes of text in a block, and in all for each bucket of keys.
BLOCK, BUCKET = 2 << 20, 8 << 20
#: Positions hashed in one go, and mean length of a section.
PIECE, SECTION = 1 << 17, 64


def packed(ascending: np.ndarray) -> bytes:
    """Steps between ascending numbers, byte plane by plane, so that the empty ones compress."""
    steps = np.diff(ascending, prepend=ascending.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


@cache
def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, out=out)


def rolling_hash(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """64-bit fingerprint of the ``length`` bytes from every position on."""
    rng = np.random.default_rng(seed)
    values, base = rng.integers(0, 1 << 64, 256, np.uint64), int(rng.integers(0, 1 << 62)) * 4 + 3
    powers, inverse = _powers(base), _powers(pow(base, -1, 1 << 64))
    hashes, sums = np.empty(max(0, len(data) - length + 1), np.uint64), np.zeros(PIECE + 1, np.uint64)
    for start in range(0, len(hashes), PIECE - length + 1):
        piece = data[start : start + PIECE]
        np.cumsum(values[piece] * powers[: len(piece)], out=sums[1 : len(piece) + 1])
        n = len(piece) - length + 1
        found = (sums[length : len(piece) + 1] - sums[:n]) * inverse[:n]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0x9E3779B97F4A7C15)
        hashes[start : start + n] = found ^ (found >> np.uint64(29))
    return hashes


class Keys:
    """The distinct keys of some positions of a block, in order, and how positions map to them."""

    def __init__(self, positions: np.ndarray, hashes: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.positions, ordered = positions[order], hashes[order]
        self.first = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(order)]
        self.group = np.cumsum(self.first) - 1
        self.values, self.at = ordered[self.first], self.positions[self.first]

    def buckets(self, count: int) -> np.ndarray:
        """Where each bucket, an equal share of the key range, begins and ends."""
        limits = np.array([(k << 64) // count for k in range(1, count)], np.uint64)
        return np.concatenate([[0], np.searchsorted(self.values, limits), [len(self.values)]]).astype(np.int64)

    def answered(self, answers: list[dict] | None, count: int) -> np.ndarray:
        """Per position, the bit that its bucket returned for its key."""
        bits, edge = np.zeros(len(self.values), bool), self.buckets(count)
        for answer in answers or []:
            start, end = edge[answer["bucket"]], edge[answer["bucket"] + 1]
            bits[start:end] = np.unpackbits(np.frombuffer(answer["bits"], np.uint8), count=end - start)
        return bits[self.group]


class Block:
    """Consecutive documents as one run of bytes."""

    def __init__(self, row: dict, length: int):
        self.data = pa.decompress(row["data"], row["n_bytes"], "zstd", asbytes=True) if row["n_bytes"] else b""
        self.bytes, self.length = np.frombuffer(self.data, np.uint8), length
        self.ends = np.cumsum(np.array(row["sizes"], np.int64))
        self.end_of = np.repeat(self.ends, row["sizes"])

    def sections(self) -> tuple[Keys, np.ndarray, np.ndarray]:
        """Keys of all sections by number, the second part of their digests, and their starts."""
        marks = np.flatnonzero(rolling_hash(self.bytes, 16, 4) % np.uint64(SECTION) == 0)
        starts = np.unique(np.concatenate([marks, self.ends[:-1], [0]]))
        starts = starts[starts < len(self.bytes)].astype(np.int64)
        stops = np.minimum(np.append(starts[1:], len(self.bytes)) + self.length - 1, self.end_of[starts])
        digests = [xxh3_128_digest(self.data[a:b]) for a, b in zip(starts.tolist(), stops.tolist())]
        parts = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        keys = Keys(np.arange(len(starts)), parts[:, 0])
        return keys, parts[keys.at, 1].astype(np.uint32), starts

    def repeated_sections(self, answers: list[dict] | None, count: int) -> np.ndarray:
        """Per byte, whether it begins a suffix in a section that occurs earlier as a whole."""
        keys, _, starts = self.sections()
        seen = np.zeros(len(starts), bool)
        seen[keys.positions] = keys.answered(answers, count) | ~keys.first
        return np.repeat(seen, np.diff(np.append(starts, len(self.bytes))))

    def sample(self) -> Keys:
        short = self.length - PERIOD + 1
        hashes = rolling_hash(self.bytes, short, 1)
        positions = (np.arange(0, len(hashes), PERIOD)[:, None] + np.array(COVER)).ravel()
        positions = positions[positions < len(hashes)]
        positions = positions[positions + short <= self.end_of[positions]]
        return Keys(positions, hashes[positions])

    def suffixes(self, answers: list[dict] | None, known: np.ndarray, count: int) -> Keys:
        """Suffixes that start up to a period before a sample position tied with another.

        Those ``known`` to start earlier too are left out.
        """
        sample = self.sample()
        alone = np.bincount(sample.group, minlength=1) == 1
        tied = sample.positions[sample.answered(answers, count) | ~alone[sample.group]]
        change = np.zeros(len(self.bytes) + 1, np.int32)
        np.add.at(change, np.maximum(tied - PERIOD + 1, 0), 1)
        np.add.at(change, tied + 1, -1)
        positions = np.flatnonzero((np.cumsum(change[:-1]) > 0) & ~known)
        positions = positions[positions + self.length <= self.end_of[positions]]
        return Keys(positions, rolling_hash(self.bytes, self.length, 2)[positions])

    def removed(self, suffixes: Keys, answers: list[dict] | None, known: np.ndarray, count: int) -> np.ndarray:
        starts = np.flatnonzero(known)
        starts = np.concatenate([starts[starts + self.length <= self.end_of[starts]], suffixes.positions[suffixes.answered(answers, count) | ~suffixes.first]])
        change = np.zeros(len(self.bytes) + 1, np.int32)
        change[starts] = 1
        np.subtract.at(change, starts + self.length, 1)
        return np.cumsum(change[:-1]) > 0


def text_blocks(df: DataFrame, id_column: str, text: str) -> DataFrame:
    """Documents in order of their ids, joined to blocks numbered in that order."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"block": number, "ids": ids, "sizes": [len(t) for t in texts], "n_bytes": size, "data": pa.compress(b"".join(texts), "zstd", asbytes=True)}], schema)

        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                texts.append(data)
                size += len(data)
                if size >= BLOCK:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield block()

    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("n_bytes", pa.int64()), ("data", pa.binary())])
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.encode(whole(F.col(text)), "UTF-8").alias("data"))
    ordered = rows.repartitionByRange("id", F.xxhash64("data")).sortWithinPartitions("id", F.xxhash64("data"))
    return ordered.mapInArrow(joined, "block long, ids array<long>, sizes array<long>, n_bytes long, data binary")


def ask_buckets(blocks: DataFrame, keys_of, count: int, exact: bool, name: str) -> DataFrame:
    """Per block, a bit for each of its keys: whether another block has it too.

    If ``exact``, only earlier blocks matter, and keys must agree in 96 bits.  Otherwise they are
    cut to 32 bits within their bucket: a chance tie only adds suffixes to sort.
    """
    kind = np.uint64 if exact else np.uint32
    cut = np.uint64(0 if exact else max(0, 33 - count.bit_length()))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                values = batch.slice(row, 1).to_pylist()[0]
                block, (keys, more) = values["block"], keys_of(values)
                edge, parts = keys.buckets(count), []
                for k in np.flatnonzero(np.diff(edge)).tolist():
                    a, b = edge[k], edge[k + 1]
                    parts.append((k, block, packed(((keys.values[a:b] - np.uint64((k << 64) // count)) >> cut).astype(kind)), more[a:b].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts) if parts else [[]] * 4, types)], ["bucket", "block", "keys", "more"])

    def tied(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("block")
        found = [unpacked(k, kind) for k in part["keys"]]
        ends, keys = np.cumsum([len(k) for k in found]), np.concatenate(found)
        more = np.frombuffer(b"".join(part["more"]), np.uint32)
        order = np.argsort(keys, kind="stable")
        same = np.diff(keys[order]) == 0
        if exact:
            same &= np.diff(more[order]) == 0
        bits = np.zeros(len(keys), bool)
        bits[order[1:][same]] = True
        if not exact:
            bits[order[:-1][same]] = True
        return pd.DataFrame({"block": part["block"], "bucket": part["bucket"], "bits": [np.packbits(b).tobytes() for b in np.split(bits, ends[:-1])]})

    types = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    keys = blocks.mapInArrow(sent, "bucket int, block long, keys binary, more binary")
    bits = keys.groupBy("bucket").applyInPandas(tied, "block long, bucket int, bits binary")
    return bits.groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias(name))


def remove_repeats(df: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes."""
    if length < PERIOD + 15:
        raise ValueError(f"length must be at least {PERIOD + 15} bytes")
    blocks = materialize(text_blocks(df, id_column, text), "blocks")
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    count = total // BUCKET + 1

    def sample_keys(row: dict) -> tuple[Keys, np.ndarray]:
        return Block(row, length).sample(), np.empty(0, np.uint32)

    def section_keys(row: dict) -> tuple[Keys, np.ndarray]:
        return Block(row, length).sections()[:2]

    def suffix_keys(row: dict) -> tuple[Keys, np.ndarray]:
        block = Block(row, length)
        keys = block.suffixes(row["samples"], block.repeated_sections(row["sections"], count), count)
        return keys, rolling_hash(block.bytes, length, 3)[keys.at].astype(np.uint32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                row = batch.slice(number, 1).to_pylist()[0]
                block = Block(row, length)
                known = block.repeated_sections(row["sections"], count)
                gone = block.removed(block.suffixes(row["samples"], known, count), row["suffixes"], known, count)
                out = []
                for doc_id, size, end in zip(row["ids"], row["sizes"], block.ends):
                    mask = gone[end - size : end]
                    spans = int(np.count_nonzero(mask[1:] & ~mask[:-1])) + bool(size and mask[0])
                    out.append((doc_id, size, int(np.count_nonzero(mask)), spans, block.bytes[end - size : end][~mask].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), result)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    result = [pa.int64()] * 4 + [pa.binary()]
    samples = materialize(ask_buckets(blocks, sample_keys, count, False, "samples"), "samples")
    sections = materialize(ask_buckets(blocks, section_keys, count, True, "sections"), "sections")
    ranked = blocks.join(samples, "block", "left").join(sections, "block", "left")
    suffixes = materialize(ask_buckets(ranked, suffix_keys, count, True, "suffixes"), "suffixes")
    return ranked.join(suffixes, "block", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeats_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages that occur earlier."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
