"""Toxicity scores on text restored from disguises by a noisy-channel decoder.

Insults are often disguised: letters become digits or signs (``1d10t``), stand apart
(``i d i o t``) or repeat (``idiooot``).  Each suspicious stretch becomes a lattice of the letters
that may have been meant.  Viterbi decoding finds the most likely path under a model of characters
and frequent words, and a fixed price for each kind of disguise.  Plain words have one path only,
themselves.  Where letters stand apart, the lattice also holds the places where words may end, as
in ``a n i d i o t``.

The score uses words and word beginnings that mark toxic training texts.  These marks come from a
bounded sample of labelled rows (``SAMPLE`` per label).  Characters and words are counted over the
whole corpus; the decoder knows all that reach a fixed share of it, so its size has a bound at any
corpus size.  Scoring reads whole texts.  A missing text counts as empty and scores like a text without
marks.  Without toxic examples every score is the prior.  Repeated rows are scored alike.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.llm.language import held_out
from spark_demand.llm.text import hash_sample, read_table, whole
from spark_demand.session import materialize

#: Labelled rows to learn from, per label.
SAMPLE = 3000
#: Least share of all character runs, and of all words, from which on the decoder knows one.
GRAM_SHARE, WORD_SHARE = 2e-6, 1e-5
#: Letters that a sign may stand for.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
#: Shortest word beginning that can be a mark, and how much of a word beginnings may take.
STEM, LONGEST_STEM = 4, 7
#: Price in nats of reading a sign as a letter, of dropping a repeated letter, and of a word that is not a frequent one.
SIGN_PRICE, REPEAT_PRICE, RARE_PRICE = 1.0, 0.5, 3.0

#: Tokens whose marks a Python worker remembers before it starts afresh.
REMEMBERED = 400_000

WORD = re.compile(r"[^\W\d_]+")
_SIGNS = re.escape("".join(LEET))
_ONE = rf"(?:[^\W\d_]|[{_SIGNS}])"  # a letter, or a sign that may stand for one
APART = re.compile(rf"(?<![^\W_]){_ONE}(?: {_ONE}){{2,}}(?![^\W_])")  # letters and signs with blanks between them
#: Words and signs are searched from where they begin only: a new search from each letter would take very long on long words.
SUSPECT = re.compile(
    rf"(?<![^\W_])(?P<apart>{_ONE}(?:(?:[.\-_]|\*(?!\*)){_ONE}){{2,}})(?![^\W_])"  # the same with dots, dashes or single stars
    rf"|(?<![^\W\d_])(?<![{_SIGNS}])[^\W\d_]*[{_SIGNS}]+[^\W\d_](?:[{_SIGNS}]*[^\W\d_])*[0-9]*"  # signs before or between letters
    rf"|(?<![^\W\d_])[^\W\d_]*(?P<same>[^\W\d_])(?P=same){{2}}[^\W\d_]*"  # a letter three times or more
)


def beginnings(word: str) -> list[str]:
    """The word itself, closed by a blank, and its beginnings, closed by a star."""
    return [word + " ", *(word[:k] + "*" for k in range(STEM, min(len(word), LONGEST_STEM) + 1))]


@dataclass
class ToxicityModel:
    grams: dict[str, float]  # log probability of a character after the two before it
    marks: dict[str, float]  # log odds of a word or word beginning
    prior: float
    slope: float = 1.0
    words: dict[str, float] = field(default_factory=dict)  # log probability of frequent words and of marks

    def restored(self, signs: str, apart: bool = False) -> str:
        """The most likely letters behind a suspicious stretch (Viterbi over the lattice).

        Where the signs stood ``apart``, a word may end after each of them.
        """
        if not WORD.search(signs):
            return signs
        columns = []
        for run in re.finditer(r"(.)\1*", signs):
            sign, count = run[1], len(run[0])
            meant = LEET.get(sign, sign)
            price = 0.0 if meant == sign else SIGN_PRICE
            most = min(count, 2)
            options = [(c * k, price + REPEAT_PRICE * (count - k if count > 2 else 2 * (count - k))) for c in meant for k in range(1, most + 1)]
            if apart:
                options += [(" ".join(letters), cost) for letters, cost in options if len(letters) > 1]
                options += [(" " + letters, cost) for letters, cost in options if columns]
            columns.append(options)
        best = {"  ": (0.0, None)}  # cost and way, a chain of letters, by state
        for options in [*columns, [(" ", 0.0)]]:
            reached: dict[str, tuple[float, tuple]] = {}
            for state, (cost, way) in best.items():
                for letters, price in options:
                    total, end = cost + price, state
                    for c in letters:
                        total -= self.grams.get(end[-2:] + c, -12.0)
                        if c == " ":
                            total, end = total - self.gains.get(end, 0.0), "  "
                        else:
                            end = end + c if end + c in self.heads else end[-1] + c
                    if end not in reached or total < reached[end][0]:
                        reached[end] = (total, (way, letters))
            best = reached
        way, chosen = best["  "][1], []
        while way:
            way, letters = way
            chosen.append(letters)
        return "".join(reversed(chosen)).strip()

    def restore(self, text: str) -> str:
        """Lower-cased text with every suspicious stretch replaced by what it stands for."""
        return SUSPECT.sub(lambda m: self.restored(m["apart"][::2], True) if m["apart"] else self.restored(m[0]), text.lower())

    def strongest(self, words: list[str]) -> str | None:
        """The strongest mark among words."""
        marks = [b for w in words if w[:STEM] in self.stems for b in beginnings(w) if b in self.marks]
        return max(marks, key=self.marks.get, default=None)

    def mark(self, token: str) -> str | None:
        """The strongest mark among the restored words of a token; remembered for a while."""
        if token not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[token] = self.strongest(WORD.findall(self.restore(token)))
        return self.known[token]

    def evidence(self, text: str) -> float:
        """Log odds of the marks in a text, each counted once."""
        text = text.lower()
        spelled = (word for m in APART.finditer(text) for word in self.restored(m[0][::2], True).split())
        found = {*map(self.mark, set(text.split())), *(self.strongest([word]) for word in spelled)}
        return sum(self.marks[m] for m in found if m)

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.prior + self.slope * self.evidence(text)))))

    def __post_init__(self):
        self.stems = {m.rstrip(" *")[:STEM] for m in self.marks}
        self.known: dict[str, str | None] = {}
        # What a frequent word is likelier than its letters, and how such words begin.  A path keeps
        # all letters of a word that may still become one of these, and else the last two.
        spelled = {f"  {w}": p + RARE_PRICE - sum(self.grams.get(f"  {w} "[i : i + 3], -12.0) for i in range(len(w) + 1)) for w, p in self.words.items()}
        self.gains = {w: gain for w, gain in spelled.items() if gain > 0}
        self.heads = {w[:k] for w in self.gains for k in range(3, len(w) + 1)}


def count_features(df: DataFrame) -> DataFrame:
    """Toxic and other texts that hold each word and word beginning.

    Toxic texts where a word first stands between the same neighbours count once for that word:
    they are copies, and copies of one toxic text say nothing about its harmless words.
    """

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            counts = defaultdict(lambda: [0, 0])
            for text, toxic in zip(part["text"], part["toxic"]):
                words = WORD.findall(text.lower())
                first = {}
                for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                    if word not in first:
                        first[word] = crc32(f"{before} {after}".encode()) if toxic else 0
                marks = {}
                for word, between in first.items():
                    for mark in beginnings(word):
                        marks.setdefault(mark, between)
                for mark, between in marks.items():
                    counts[mark, between][toxic] += 1
            yield pd.DataFrame([(*k, *v) for k, v in counts.items()], columns=["feature", "between", "other", "toxic"])

    found = df.select(whole(F.col("text")).alias("text"), "toxic").mapInPandas(counted, "feature string, between long, other long, toxic long")
    once = found.groupBy("feature", "between").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    return once.groupBy("feature").agg(F.sum("other").alias("other"), F.sum(F.least("toxic", F.lit(1))).alias("toxic"))


def count_words(corpus: DataFrame) -> DataFrame:
    """How often each lower-cased word occurs in all texts."""
    words = corpus.select(F.explode(F.split(F.lower(whole(F.col("text"))), r"[^\p{L}]+")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("word <> ''")


def known_language(corpus: DataFrame, features: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Log probabilities of characters after the two before them, and of words.

    Both mix the whole corpus with the toxic sample half and half, as toxic words may be rare in the corpus.
    """
    toxic = features.where(F.col("feature").endswith(" ") & (F.col("toxic") > 0)).select(F.rtrim("feature").alias("word"), F.lit(0).alias("n"), "toxic")
    counts = materialize(count_words(corpus).withColumn("toxic", F.lit(0)).unionByName(toxic).groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")), "words")
    n, n_toxic = counts.agg(F.sum("n"), F.sum("toxic")).first()
    share = (F.col("n") / max(n or 0, 1) + F.col("toxic") / max(n_toxic or 0, 1)) / 2
    shared = counts.select("word", share.alias("share"))
    words = {r["word"]: math.log(r["share"]) for r in shared.where(F.col("share") >= WORD_SHARE).collect()}
    padded = F.concat(F.lit("  "), "word", F.lit(" "))
    runs = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(padded, i, 3))).alias("gram")
    grams = shared.select(runs, "share").groupBy("gram").agg(F.sum("share").alias("share"))
    grams = materialize(grams, "characters")
    total = grams.agg(F.sum("share")).first()[0] or 1.0
    kept, after = {r["gram"]: r["share"] for r in grams.where(F.col("share") >= GRAM_SHARE * total).collect()}, defaultdict(float)
    for gram, weight in kept.items():
        after[gram[:2]] += weight
    return {g: math.log(w / (after[g[:2]] + GRAM_SHARE)) for g, w in kept.items()}, words


def learn_toxicity(df: DataFrame, sample: int = SAMPLE, corpus: DataFrame | None = None) -> ToxicityModel:
    """A model from at most ``sample`` rows per label of (doc_id, text, toxic), and from all texts of ``corpus``.

    Without a corpus the labelled rows stand for it.
    """
    labelled = df.filter(F.col("toxic").isin(0, 1))
    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, other = min(n.get(1, 0), sample), min(n.get(0, 0), sample)
    prior = math.log((n.get(1, 0) + 0.5) / (n.get(0, 0) + 1.5))
    if not toxic:
        return ToxicityModel({}, {}, min(prior, -1.0))
    counts = materialize(count_features(labelled), "features")
    odds = F.log((F.col("toxic") + 0.1) / (toxic + 0.2)) - F.log((F.col("other") + 0.1) / (other + 0.2))
    # A mark must be too unlikely to arise by chance, among as many features as there are.
    both, share = F.col("toxic") + F.col("other"), toxic / (toxic + other)
    surprise = F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / (both * (1 - share)))).otherwise(0.0)
    words = counts.filter("toxic > 1").withColumns({"odds": odds, "surprise": surprise})
    marks = words.filter((F.col("odds") > 2.5) & (F.col("surprise") > math.log(max(counts.count(), 1)) + 1)).select("feature", "odds", "toxic").collect()
    grams, known = known_language(labelled if corpus is None else corpus, counts)
    for r in marks:  # rare ones too, or a disguised mark would not be read as one
        if r["feature"].endswith(" "):
            known.setdefault(r["feature"][:-1], math.log(WORD_SHARE))
    return ToxicityModel(grams, {r["feature"]: r["odds"] for r in marks}, min(prior, -1.0) - 2.0, words=known)


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """At most ``sample`` documents of each label; held-out ones never."""
    open_labels = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = hash_sample(open_labels, "toxic", sample)
    # Twice ``sample`` ids at most, so they may be sent to every executor.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield texts.map(shared.value.score).astype("float64")

    return df.withColumn("toxicity", score(whole(F.col(text))))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(labelled_sample(docs, read_table(spark, data_dir, "labels")), corpus=docs)
    rated = score_toxicity(docs, model)
    return rated.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
