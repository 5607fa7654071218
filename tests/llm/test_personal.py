"""Personal data found by plain patterns, by checksums and by words nearby.

All addresses and numbers are made up for the tests or printed in manuals.
"""

import hashlib
import random
import re

from spark_demand.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def plain_spans(text):
    """Spans of the plain kinds by the patterns themselves."""
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                spans.append((m.start(), rank, m.end()))
    return sorted(spans)


def test_plain_kinds_equal_their_patterns():
    rng, found = random.Random(4), set()
    parts = ["@", ".", " ", "-", "+", "a", "b.c", "x@y.z", "1", "25", "255.", "4111 1111 1111 1111", "+49 30 1234567", "10.0.0.1", "(", ")", "ñ", "🙂"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        spans = [s[:3] for s in personal.personal_spans(text) if s[1] < len(PATTERNS)]
        assert spans == plain_spans(text), text
        found |= {s[1] for s in spans}
    assert found == {0, 1, 2, 3}


def kinds(text):
    return [(personal.KINDS[rank], text[start:end]) for start, rank, end, _ in personal.personal_spans(text)]


def test_checksums_and_context():
    assert kinds("pay to DE89 3704 0044 0532 0130 00 NOW") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert kinds("pay to DE88 3704 0044 0532 0130 00 now") == []
    # Two numbers in a row are longer than any one, but each is recognised by itself.
    assert kinds("+1 (377) 555-0271 4111111111111111") == [("phone_part", "+1 (377) 555-0271"), ("card_part", "4111111111111111")]
    assert kinds("call 030 1234 5678 today") == [("local_phone", "030 1234 5678")] and kinds("size 030 1234 5678 today") == []
    assert kinds("SSN 123-45-6789") == [("social_number", "123-45-6789")]
    assert kinds("invoice 123-45-6789 for tax") == [] and kinds("123-45-6789") == []


def test_long_texts_take_little_time():
    for part in ("a", "1", "1 ", "a@", "1.", "+1 ", "(", "DE89", "A1B2 ", "a-", "🙂"):
        personal.personal_spans(part * 200_000)


def test_documents(spark, tmp_path):
    texts = {1: None, 2: "", 3: "é🙂 mail me@example.com or 10.0.0.1", 4: "x " * 100_000 + "me@example.com"}
    rows = [(i, t, "kept") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, personal_data string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = personal.personal_data_in_documents(spark, str(tmp_path)).collect()
    assert len(found) == 5
    by_id = {r.doc_id: r for r in found}
    assert by_id[3].spans == "email:8:22,ip:26:34" and (by_id[3].n_email, by_id[3].n_ip, by_id[4].n_email) == (1, 1, 1)
    assert by_id[3].base_sha256 == hashlib.sha256(by_id[3].spans.encode()).hexdigest()
    assert by_id[1].spans == by_id[2].spans == ""
    assert personal.find_personal_data(docs).columns == docs.columns
    assert personal.find_personal_data(docs.limit(0)).count() == 0
