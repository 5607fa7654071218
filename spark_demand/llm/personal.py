"""Personal data: patterns propose spans, checksums confirm them, and words nearby adjust their score.

E-mail addresses, IP addresses, payment cards and international phone numbers of a plain form are
always reported.  Beyond them, weaker candidates are scored: a number that passes its checksum (Luhn
for cards, mod 97 for IBANs) gains, and so does one that stands near a word such as "phone" or
"passport".  Words that announce another kind of number, such as "invoice", cost it.  Candidates that
reach ``LIMIT`` are reported too:

* ``iban``: international bank account numbers;
* ``card_part``, ``phone_part``: cards and phone numbers within a longer row of digits;
* ``local_phone``, ``social_number``: numbers without a checksum, which need a word to support them.

Positions are code points, ends exclusive.  A missing text counts as empty and holds nothing; repeated
rows each keep their own result.  Every search takes time in proportion to the text, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.llm.text import read_table, whole

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "card_part", "phone_part", "local_phone", "social_number")
BASE_KINDS = KINDS[:4]

#: The part of an address from its @ on; what stands before it is found by going back from there.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
CARD_PART = re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])")
PHONE_PART = re.compile(r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{3,4}){2}(?![0-9])")
LOCAL_PHONE = re.compile(r"(?<![\w+.)-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /.-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![\w-]|\.[0-9])")
SOCIAL_NUMBER = re.compile(r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])")

#: What a candidate scores by its form alone, with its checksum, and near words for or against it.
FORM = {"iban": 0.3, "card_part": 0.2, "phone_part": 0.6, "local_phone": 0.3, "social_number": 0.3}
CHECKED, SUPPORTED, OPPOSED, LIMIT = 0.4, 0.3, -0.2, 0.5
#: Code points before and after a candidate in which its words are looked for.
BEFORE, AFTER = 50, 20
#: Words that support a kind of number, in English, German, French and Spanish.
SUPPORT = {
    "iban": r"iban|bank|account|konto|compte|cuenta",
    "card": r"card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|tel|telephone|call|mobile|cell|fax|telefon|handy|mobil|anruf|téléphone|portable|appelez|teléfono|móvil|llame",
    "social_number": r"ssn|social|security|insurance|tax|sozialversicherung|sécurité|seguro",
}
SUPPORT_WORDS = {kind: re.compile(rf"(?<!\w)(?:{words})(?!\w)", re.I) for kind, words in SUPPORT.items()}
#: Words that announce a number of another kind.
OPPOSE_WORDS = re.compile(r"(?<!\w)(?:order|invoice|isbn|version|serial|part|rechnung|bestellung|facture|commande|factura|pedido)(?!\w)", re.I)


def luhn(digits: str) -> bool:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an IBAN without blanks leaves 1 when divided by 97, letters counting from 10."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < match.start():
            last = match.end()
            yield start, last


def is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def accounts(text: str) -> Iterator[tuple[int, int, bool]]:
    """IBANs; letters that follow one without belonging to it are left out."""
    for match in IBAN.finditer(text):
        found = match[0]
        while len(found) >= 15 and not mod_97(found.replace(" ", "")):
            found = found.rpartition(" ")[0]
        if len(found) >= 15:
            yield match.start(), match.start() + len(found), True


def context_score(text: str, start: int, end: int, kind: str) -> float:
    """Gain or loss by the words around a candidate."""
    near = f"{text[max(0, start - BEFORE) : start]} {text[end : end + AFTER]}"
    words = SUPPORT_WORDS[next(k for k in SUPPORT if k in kind)]
    return SUPPORTED * bool(words.search(near)) + OPPOSED * bool(OPPOSE_WORDS.search(near))


def personal_spans(text: str) -> list[tuple[int, int, int, float]]:
    """(start, rank of the kind, end, score) of all personal data in a text, in this order."""
    base = [(start, end, "email") for start, end in emails(text)]
    base += [(m.start(), m.end(), "ip") for m in IP.finditer(text) if is_ip(m[0])]
    weak: list[tuple[int, int, str, bool]] = []
    for kind, pattern, least, most, part in (("card", CARD, 14, 19, CARD_PART), ("phone", PHONE, 10, 15, PHONE_PART)):
        for match in pattern.finditer(text):
            digits = digits_of(match[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                base.append((match.start(), match.end(), kind))
            elif len(digits) > most:
                inner = part.finditer(text, match.start(), match.end())
                weak += [(m.start(), m.end(), f"{kind}_part", kind == "card") for m in inner if kind == "phone" or luhn(digits_of(m[0]))]
    weak += [(start, end, "iban", checked) for start, end, checked in accounts(text)]
    for kind, pattern in (("local_phone", LOCAL_PHONE), ("social_number", SOCIAL_NUMBER)):
        weak += [(m.start(), m.end(), kind, False) for m in pattern.finditer(text)]
    spans = [(start, KINDS.index(kind), end, 1.0) for start, end, kind in base]
    taken = sorted((start, end) for start, end, _ in base)
    at, free = 0, 0
    for start, end, kind, checked in sorted(weak, key=lambda w: (w[0], KINDS.index(w[2]))):
        while at < len(taken) and taken[at][0] < end:
            free, at = max(free, taken[at][1]), at + 1
        score = FORM[kind] + CHECKED * checked + context_score(text, start, end, kind)
        if start >= free and score >= LIMIT - 1e-9:
            spans.append((start, KINDS.index(kind), end, round(min(score, 1.0), 2)))
            free = end
    return sorted(spans)


def personal_data(text: Column) -> Column:
    """Array of (start, rank, end, score) structs, ordered by start."""

    @F.pandas_udf("array<struct<start:int,rank:int,end:int,score:double>>")
    def found(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("start", "rank", "end", "score")
        for texts in parts:
            yield pd.Series([[dict(zip(names, span)) for span in personal_spans(t)] for t in texts], dtype=object)

    return found(whole(text))


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``: an array of (start, rank, end, score, kind), ordered by start.

    A column of that name is replaced; all others are kept.
    """
    kinds = F.array(*[F.lit(k) for k in KINDS])
    named = lambda s: s.withField("kind", F.get(kinds, s["rank"]))
    return df.withColumn("personal_data", personal_data(F.col(text))).withColumn("personal_data", F.transform("personal_data", named))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the plain kinds, a digest of them, all spans and their scores."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("personal_data", lambda s: s["rank"] < len(BASE_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    scores = F.array_join(F.transform("personal_data", lambda s: s["score"].cast("string")), ",")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"), scores.alias("scores"))
