"""Spans against plain patterns, checksums by example, and masking.  All personal data is made up."""

from __future__ import annotations

import random
import re

import pytest

from featurekiln.llm.pii import BASE_KINDS, find_personal_data, find_spans, luhn_valid, mask_personal_data, mod97_valid
from tests.llm.texts import SCHEMA, odd_rows

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_valid(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if passes(k, m.group())]


@pytest.mark.parametrize("seed", range(6))
def test_base_spans_match_the_plain_patterns(seed):
    rng = random.Random(seed)
    parts = ["a@b.c", "x@y", "@", ".", "-", " ", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "é", "12", "+", "\n", "john.doe@mail.example.com", "(", "300"]
    for _ in range(400):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        assert sorted(s[:3] for s in find_spans(text) if s[0] in BASE_KINDS) == sorted(plain_spans(text)), text


def test_checksums_and_context():
    assert luhn_valid("4111111111111111") and not luhn_valid("4111111111111112")
    assert mod97_valid("GB82WEST12345698765432") and not mod97_valid("GB83WEST12345698765432")
    key = "0f" * 20
    assert [s[0] for s in find_spans(f'token = "{key}"')] == ["secret"]
    assert find_spans(f"commit {key} fixes it") == []
    assert [s[0] for s in find_spans("IBAN GB82 WEST 1234 5698 7654 32 please") if s[0] == "iban"] == ["iban"]


def test_account_numbers_end_where_their_country_says():
    spanish, belgian, british = "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32"
    found = lambda text: [text[start:end] for kind, start, end, _ in find_spans(text) if kind == "iban"]
    for number in (spanish, belgian, british):
        for after in ("", " BIC CAIXESBB", " 2024", " SWIFTCODE", ", BIC", " A"):
            assert found(f"IBAN {number}{after}") == [number]
            assert found(f"IBAN {number.replace(' ', '')}{after}") == [number.replace(" ", "")]
    assert found(f"{spanish} {belgian} {british}") == [spanish, belgian, british]
    assert found(f"REF AB12 3456 7890 {spanish}") == [spanish]
    assert found(spanish + "7") == []


def test_long_runs_of_digits_take_linear_time():
    assert find_spans("1" * 300_000 + "." * 1000) == []


def test_tables_with_odd_rows(spark):
    rows = odd_rows() + [(50, "write to a.b@mail.example.com or +1 555 010 9999", "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert find_personal_data(docs).where("size(pii_spans) > 0").select("doc_id").collect() == [(50,)]
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == len(rows)
    assert masked.where("doc_id = 50").first().text == "write to <EMAIL> or <PHONE>"
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
