"""Secret scan: credentials by pattern, and random-looking strings by sliding-window entropy.

Everything is column expressions on one row, so a scan needs no shuffle.  Three patterns find
credentials of a known form.  Beyond them, candidate strings (long runs of token characters
that mix letters and digits) are searched with a sliding window: character counts are kept
incrementally, one character entering and one leaving per step, and a window whose Shannon
entropy reaches the limit of its character class marks a secret.  An allow-list suppresses
strings that look random but are public by nature, such as UUIDs.

A missing text counts as empty and holds no secrets; repeated rows each keep their own result.
Positions are code points, ends exclusive.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.llm.text import bound, read_table, scan_array, whole

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_token")

#: Character classes for the entropy search: kind, candidate pattern, entropy limit in bits.
CLASSES = (
    ("entropy_hex", r"(?<![A-Za-z0-9+/_-])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{20,}(?![A-Za-z0-9+/_-])", 2.9),
    ("entropy_token", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}", 3.7),
)
#: Public by nature: UUIDs, digests with a named algorithm, keys printed in manuals, paths of plain words.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^(?i:sha(1|256|384|512)-)",
    r"^[A-Za-z0-9+/]{30}EXAMPLEKEY$",
    r"^[A-Za-z]*+(?:[/_-](?:[0-9]{1,4}|[A-Za-z]*+))++$",  # never steps back, so its length does not matter
)
#: Parts of a path between the segments that hold a placeholder; those say nothing about their neighbours.
PARTS = r"(?<![^/])(?:(?![^/]*(?i:example|placeholder|changeme|x{6,}))(?:[^/]++/?+|/))++"
WINDOW = 20


def located(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as an array of (start, end, found)."""

    def with_ends(m: Column) -> Column:
        lengths = F.transform(m["found"], lambda found, i: F.length(F.get(m["gaps"], i)) + F.length(found))
        return F.transform(
            F.arrays_zip(m["found"].alias("found"), scan_array(lengths, lambda a, b: a + b).alias("end")),
            lambda x: F.struct((x["end"] - F.length(x["found"])).alias("start"), x["end"].alias("end"), x["found"].alias("found")),
        )

    def matched(gaps: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        return F.when(F.size(gaps) > 1, bound(F.struct(gaps.alias("gaps"), found.alias("found")), with_ends)).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>"))

    return bound(F.split(text, pattern, -1), matched)


def entropy_windows(candidate: Column, limit: float, width: int = WINDOW) -> Column:
    """First start and last end of the windows that reach ``limit`` bits, or nulls.

    The entropy of a window is log2(width) - sum(c * log2(c)) / width over its character
    counts c; a step changes only the two counts of the characters that enter and leave.
    """
    load = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(width + 2)])
    most = (math.log2(width) - limit) * width + 1e-9

    def step(codes: Column, state: Column, i: Column) -> Column:
        new, old = F.get(codes, i), F.coalesce(F.get(codes, i - width), F.lit(-1))
        n_new, n_old = F.get(state["counts"], new), F.coalesce(F.get(state["counts"], old), F.lit(0))
        gone = F.when(old >= 0, F.get(load, n_old - 1) - F.get(load, n_old)).otherwise(0.0)
        total = state["load"] + F.when(new == old, F.lit(0.0)).otherwise(F.get(load, n_new + 1) - F.get(load, n_new) + gone)
        counts = F.transform(state["counts"], lambda n, k: n + (k == new).cast("int") - (k == old).cast("int"))
        high = (i >= width - 1) & (total <= most)
        return F.struct(
            counts.alias("counts"),
            total.alias("load"),
            F.when(high & state["start"].isNull(), i - width + 1).otherwise(state["start"]).alias("start"),
            F.when(high, i + 1).otherwise(state["end"]).alias("end"),
        )

    def searched(codes: Column) -> Column:
        none = F.lit(None).cast("int")
        empty = F.struct(F.array_repeat(F.lit(0), F.array_max(codes) + 1).alias("counts"), F.lit(0.0).alias("load"), none.alias("start"), none.alias("end"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), empty, lambda s, i: step(codes, s, i), lambda s: F.struct(s["start"], s["end"]))

    def coded(chars: Column) -> Column:
        return bound(F.array_distinct(chars), lambda alphabet: F.transform(chars, lambda c: (F.array_position(alphabet, c) - 1).cast("int")))

    return bound(bound(F.split(candidate, ""), coded), searched)


def _allowed(found: Column) -> Column:
    return reduce(lambda a, b: a | b, [found.rlike(p) for p in ALLOWED])


def _span(kind: str, start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.cast("int").alias("end"), F.lit(kind).alias("kind"))


def _spans(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda m: _span(kind, m["start"], m["end"]))


def _random_spans(text: Column, kind: str, pattern: str, limit: float) -> Column:
    def parts(whole_match: Column) -> Column:
        return F.transform(located(whole_match["found"], PARTS), lambda p: F.struct((whole_match["start"] + p["start"]).alias("start"), p["found"].alias("found")))

    matches = F.filter(located(text, pattern), lambda m: ~_allowed(m["found"]))
    candidates = F.filter(F.flatten(F.transform(matches, parts)), lambda m: m["found"].rlike(pattern) & ~_allowed(m["found"]))
    windows = F.transform(candidates, lambda m: F.struct(m["start"].alias("at"), entropy_windows(m["found"], limit).alias("high")))
    return F.transform(F.filter(windows, lambda x: x["high"]["start"].isNotNull()), lambda x: _span(kind, x["at"] + x["high"]["start"], x["at"] + x["high"]["end"]))


def secret_spans(text: Column) -> tuple[Column, Column]:
    """Spans found by pattern, and spans that only the entropy search finds."""
    text = whole(text)
    assigned = F.filter(located(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 2)) >= 8)
    base = F.concat(_spans("assign", assigned), _spans("access", located(text, ACCESS)), _spans("hex", located(text, HEX)))
    return base, F.concat(*[_random_spans(text, *each) for each in CLASSES])


def find_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pattern_secrets`` and ``secrets``: arrays of (start, rank, end, kind), by start."""
    base, random = secret_spans(F.col(text))
    found = df.withColumns({"pattern_secrets": F.array_sort(base), "random_strings": random})
    new = F.filter("random_strings", lambda r: ~F.exists("pattern_secrets", lambda p: (p["start"] <= r["start"]) & (r["end"] <= p["end"])))
    return found.withColumn("secrets", F.array_sort(F.concat("pattern_secrets", new))).drop("random_strings")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""

    def cut(ends: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            return F.when((i > 0) & (span["start"] < before), "").otherwise(F.concat(F.substring(text, before + 1, span["start"] - before), F.lit(mark)))

        return F.concat(F.array_join(F.transform(spans, piece), ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(bound(scan_array(F.transform(spans, lambda s: s["end"]), F.greatest), cut))


def redact_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with secrets in ``text`` replaced by ``[secret]``."""
    found = find_secrets(df.select(F.struct("*").alias("row"), F.col(text).alias("whole_text")), "whole_text")
    return found.select("row.*", F.when(F.size("secrets") > 0, redacted(F.col("whole_text"), F.col("secrets"))).otherwise(F.col("whole_text")).alias("clean_text")).select(
        *[F.col("clean_text").alias(c) if c == text else F.col(f"`{c}`") for c in df.columns]
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of those spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("pattern_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(_listed(F.col("pattern_secrets")), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
